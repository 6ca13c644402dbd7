"""Readers and writers: CSV, Parquet, headerless text and raw delimited lines."""
