"""Electricity warehouse and storm and flood loss model on Apache Spark."""

__version__ = "0.1.0"
