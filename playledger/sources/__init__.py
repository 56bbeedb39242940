"""Readers and writers for input tables, landed pages, the Parquet star schema and relational databases."""
