"""Data sources and sinks: Parquet tables, CSV folders and external services."""
