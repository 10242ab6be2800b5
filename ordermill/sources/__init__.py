"""Readers and writers: raw export CSV files and stored Parquet tables."""
