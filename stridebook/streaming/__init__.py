"""Streaming jobs that update tables incrementally as input files arrive.

Phones can sync weeks late and no record may be dropped, so there are no watermarks. State is kept
in partitioned Parquet tables rather than in an unbounded state store, and each micro-batch
rewrites only the partitions it affects. A job processes all available input and returns;
rerunning it with the same ``output`` resumes from its checkpoint.
"""
