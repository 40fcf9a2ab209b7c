"""Batch jobs.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables defined in
``schemas.TABLE_SCHEMAS``, and returns a DataFrame. A job that also writes files takes
``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module, written
independently of the Spark code. The tests compare their results.
"""
