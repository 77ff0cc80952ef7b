"""Predefined reports and jobs over the registry tables.

Each takes a SparkSession and the tables directory, and returns a DataFrame. Those that also write
results take an optional ``output_dir``, which defaults to a new directory in the shared workspace.
Where a result can be expressed in SQL, the corresponding ``*_sql`` module provides a DuckDB
reference query, and the tests compare the two.
"""
