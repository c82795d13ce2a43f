"""Data quality checks and corrections for the training log."""
