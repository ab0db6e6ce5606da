"""Readers and writers: Parquet tables, CSV files and raw uploaded lines."""
