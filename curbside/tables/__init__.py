"""Parquet output tables with atomic, exactly-once writes."""
