"""Readers and writers for landing data, CSV files and the Parquet warehouse."""
