"""Data sources: table definitions, shared storage, health exports and API responses."""
