"""Clickstream ingest, reporting and modelling for online shops, on Apache Spark."""

__version__ = "0.1.0"
