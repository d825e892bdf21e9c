"""Structured Streaming jobs, sinks and aggregations."""
