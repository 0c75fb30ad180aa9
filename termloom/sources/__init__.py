"""Readers and writers: text folders, stored line files and Parquet tables."""
