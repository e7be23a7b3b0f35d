"""Analytics for 5v5 match data on Apache Spark."""

__version__ = "0.1.0"
