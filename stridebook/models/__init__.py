"""Spark MLlib models trained on activity log data.

Each job trains on an earlier period, predicts a later one, and writes the fitted ``model`` and an
``evaluation`` against a simple baseline to its output directory.
"""
