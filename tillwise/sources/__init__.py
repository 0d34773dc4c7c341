"""Readers and writers for landing zone CSV, Parquet, JSON, warehouse and relational tables, and saved models."""
