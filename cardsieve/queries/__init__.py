"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Each ``*_SQL`` constant
following a function is its DuckDB reference query; the tests compare their results.
"""
