"""Predefined reports and job runs. Each takes a session and a directory of raw tables, and returns a DataFrame.

By default, they run as of the fixed time in :mod:`funnelmart.queries.defaults`, so results are reproducible.
Queries that write data use a new directory under ``spark.checkpoint.dir``; for persistent output, call the
underlying plans directly.

Each ``*_sql`` module is a reference implementation of the corresponding query module in plain DuckDB SQL, and is
not designed to scale. The tests compare the two.
"""
