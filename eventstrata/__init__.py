"""Layered event analytics on Spark: raw JSON lines to bronze, silver and gold Parquet tables."""
