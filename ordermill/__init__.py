"""Order feed ingestion, data quality checks, data marts and sales analytics on Apache Spark."""

__version__ = "0.1.0"
