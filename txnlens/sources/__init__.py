"""Readers and writers: parquet tables, CSV drops, zipped CSV drops, CSV and report sinks."""
