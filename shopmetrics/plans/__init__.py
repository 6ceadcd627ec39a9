"""Analyses: each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the raw Parquet tables (``<name>.parquet``). Constants named
``*_SQL`` state the same result as standard SQL over those tables (views named like the
tables); the test suite runs them in DuckDB and compares.
"""
