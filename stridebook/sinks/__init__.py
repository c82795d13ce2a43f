"""Data sinks: Parquet tables, CSV exports, landed files and incrementally merged tables."""
