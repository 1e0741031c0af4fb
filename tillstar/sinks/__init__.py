"""Data sinks: Parquet and CSV tables with idempotent writes."""
