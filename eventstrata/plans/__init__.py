"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries that write tables use a new workspace in the session's shared directory and return the
data read back from those tables. Most queries have a matching `_SQL` constant: an independent
DuckDB SQL reference implementation that the tests compare results against.
"""
