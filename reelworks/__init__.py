"""Cleaning, reporting and streaming counters for a crawled film catalogue, built on Apache Spark."""

__version__ = "0.1.0"
