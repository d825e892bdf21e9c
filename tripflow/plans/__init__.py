"""Predefined queries over a recorded dataset (see `tripflow.sources.dataset`).

Each query takes `(spark, data_dir)` and returns a DataFrame. The dataset is read-only: queries that
run a job write to their own locations in the shared scratch directory and return the job's output.
"""
