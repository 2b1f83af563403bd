"""Predefined queries: each takes a session and a Parquet data directory and returns a DataFrame.

Queries that write data use a new subdirectory of ``spark.checkpoint.dir``; call the jobs in
``formgrid.plans`` and ``formgrid.streaming`` to choose the output path. The ``*_SQL`` constant
next to a query is its DuckDB reference implementation, and the tests compare their results.
"""
