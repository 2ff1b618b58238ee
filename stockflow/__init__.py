"""Collect, store and analyse stock prices and stock news on Apache Spark."""

__version__ = "0.1.0"
