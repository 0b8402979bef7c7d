"""Data sources and sinks: CSV exports, Parquet extracts, tables and scratch storage."""
