"""Readers and writers: parquet tables, dump lines, XML records, HTML anchors, CSV."""
