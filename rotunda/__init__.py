"""Spark jobs that turn messy campaign-finance and legislator records into traceable tables."""

__version__ = "0.1.0"
