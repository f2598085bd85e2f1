"""Batch jobs of the three workloads.  Each public job is ``job(spark, data_dir, **params)``."""
