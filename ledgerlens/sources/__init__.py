"""Readers and writers: Parquet tables, raw export lines and text results."""
