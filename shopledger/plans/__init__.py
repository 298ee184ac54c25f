"""Batch jobs. Each takes ``(spark, source_dir, store_dir=None)`` and returns its result as a DataFrame."""
