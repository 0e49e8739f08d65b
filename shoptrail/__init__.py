"""Clickstream analytics for online shops, written with Spark DataFrames."""

__version__ = "0.1.0"
