"""Predefined queries over a directory of Parquet tables, each called with ``(spark, data_dir)``.

Queries that write data take an optional ``output`` path, which defaults to a new path in the shared
checkpoint directory, and return the data they wrote. If a query can be expressed in SQL, a constant
named after it holds the equivalent DuckDB statement, and the tests compare the two results.
"""
