"""Compute structural metrics of very large graphs on Spark, exactly or by block sampling."""

__version__ = "0.1.0"
