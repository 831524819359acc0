"""Select, evaluate and apply classifiers on large tables with Apache Spark."""

__version__ = "0.1.0"
