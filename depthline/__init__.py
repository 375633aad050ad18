"""Level-2 order-book analytics on Apache Spark."""

__version__ = "0.2.0"
