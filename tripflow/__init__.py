"""Batch and streaming ride-event analytics on Apache Spark."""

__version__ = "0.2.0"
