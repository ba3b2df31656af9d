"""Readers for the raw tables, text logs, JSON, Parquet stores, catalog tables and JDBC."""
