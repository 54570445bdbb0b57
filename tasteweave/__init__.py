"""Collaborative filtering on Spark: from raw ratings files to predictions and recommendations."""

__version__ = "0.1.0"
