"""Named queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The input folder is never modified. Queries that write take an ``output`` folder or a ``store``, and
default to scratch space in shared storage. Each ``*_sql`` module holds the DuckDB reference SQL for
the corresponding query module, which the tests use to compute expected results.
"""
