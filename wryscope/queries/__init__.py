"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Each ``<topic>_sql`` module implements the queries of ``<topic>`` in plain DuckDB SQL. The tests
compare the two implementations, and the SQL also serves as a concise specification of each result.
"""
