"""Prebuilt pipelines for the customers and accounts dataset.

Each plan takes a SparkSession and the directory containing the dataset's Parquet tables. It composes
the library's jobs, writes their output to a new workspace, and returns the result. Where that result can be
expressed in SQL, the sibling ``*_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
