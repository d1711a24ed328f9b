"""A subscriber, billing and usage lakehouse for a mobile operator, built on plain PySpark."""

__version__ = "0.1.0"
