"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each ``<topic>_sql`` module holds the DuckDB reference SQL that the tests compare ``<topic>`` results against.
"""
