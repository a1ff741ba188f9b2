"""Ingest, validation, warehousing and churn analytics for a retail bank, on Apache Spark."""

__version__ = "0.1.0"
