"""Load, profile and model movie ratings with Apache Spark."""

__version__ = "0.1.0"
