"""Readers and writers: parquet feeds and stores, CSV drop folders, JDBC tables."""
