"""Predefined jobs that run on a directory of measurement tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding jobs. The tests
compare job output against these queries.
"""
