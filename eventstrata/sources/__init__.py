"""Readers and writers: JSON-lines events, the users CSV and date-partitioned Parquet tables."""
