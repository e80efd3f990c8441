"""Data sources: Parquet exports, a relational database, holiday responses and delivered JSON files."""
