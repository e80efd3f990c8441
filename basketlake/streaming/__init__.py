"""Structured Streaming jobs. Late records are never dropped, and restarts do not double-count."""
