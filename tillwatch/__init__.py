"""Data quality checks, sales metrics and failure monitoring for purchase records, built on Apache Spark."""

__version__ = "0.1.0"
