"""Comparisons and summaries across all athletes."""
