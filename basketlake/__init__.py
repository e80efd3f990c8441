"""A PySpark sales lakehouse with market basket analysis and cross-sell recommendations."""

__version__ = "0.1.0"
