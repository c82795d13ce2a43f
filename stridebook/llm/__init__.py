"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module. ``jobs`` applies them to the tables
in a data directory. The rest of the library does not depend on this package.
"""
