"""Data quality checks, profiling and analytics for hospital records on Apache Spark."""

__version__ = "0.1.0"
