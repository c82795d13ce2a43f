"""Ingestion jobs for raw inputs: health exports, API responses and fetched activities."""
