"""Access-log analytics on PySpark: top URLs, traffic over time and data quality checks."""

__version__ = "0.1.0"
