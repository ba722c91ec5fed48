"""Predefined queries over a directory of input tables, grouped by domain.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it in a
scratch directory, including its writes. A ``.sql`` file next to a query is an unoptimized DuckDB
reference implementation, and the tests check that both produce the same result.
"""
