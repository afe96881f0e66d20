"""Readers and writers: parquet tables, raw text files and text report sinks."""
