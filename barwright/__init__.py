"""Load, maintain, audit and analyse market price bars on Apache Spark."""

__version__ = "0.1.0"
