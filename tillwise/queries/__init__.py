"""Predefined reports over a directory of Parquet tables. Each report takes ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. Tests compare their results.
"""
