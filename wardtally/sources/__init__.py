"""Readers and writers for Parquet, CSV, raw text files and tables that support upserts."""
