"""Readers and writers: typed Parquet tables, landed text lines, text shards."""
