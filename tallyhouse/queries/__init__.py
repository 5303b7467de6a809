"""Predefined queries and jobs over the bank's input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use an isolated warehouse under
``spark.checkpoint.dir`` and never modify ``data_dir``.

Where a query has an exact result, the ``<NAME>_SQL`` constant after the function is a reference implementation in plain
DuckDB SQL over the same tables, not optimized for scale. The tests compare each query against its reference SQL.
"""
