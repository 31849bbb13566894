"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``. Most queries have a
matching ``*_SQL`` constant with a reference implementation in DuckDB SQL that is not designed to
scale. It documents the query, and the tests compare the two results.
"""
