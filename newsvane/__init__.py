"""Batch and streaming entity and sentiment analytics for news articles on Apache Spark."""

__version__ = "0.2.0"
