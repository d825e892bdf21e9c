"""Batch jobs that maintain stored data. Each job is safe to retry after a failure."""
