"""Readers and writers for Parquet tables, history CSV files and versioned job output."""
