"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write data also take an ``output`` directory. Most jobs have an accompanying ``.sql`` file with an
equivalent DuckDB query; the tests compare the two.
"""
