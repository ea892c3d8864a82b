"""Predefined queries over a directory of raw datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use their own scratch layout under ``spark.checkpoint.dir``, so jobs can be tested on real
data without touching production tables. Where a query is expressible in SQL, an adjacent ``*_SQL`` constant holds the
DuckDB equivalent over views named after the datasets; the tests check that both return the same result.
"""
