"""Runnable jobs and reports.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``work_dir``: pass the same directory to rerun or resume a job, or omit it to
create a new one under ``spark.checkpoint.dir``.

The ``*_sql`` modules hold independent DuckDB reference queries that the tests compare results against.
"""
