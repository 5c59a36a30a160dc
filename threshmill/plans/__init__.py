"""Runnable jobs over the tables in `threshmill.sources.catalog`.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Writes are idempotent: rerunning with the same ``out_dir`` overwrites or resumes the output and
never duplicates rows.

Each ``*_sql`` module holds reference DuckDB queries for the corresponding jobs, used by the tests.
"""
