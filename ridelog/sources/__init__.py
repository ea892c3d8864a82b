"""Readers for CSV exports, Parquet directories, tables and the catalog."""
