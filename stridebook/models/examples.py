"""Prepare training examples for MLlib."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    log,
    pmod,
    xxhash64,
)

from stridebook.functions.values import clamp

_PARTITION_ROWS = 10_000


def build_feature_array(columns: Sequence[Column], missing: float = 0.0) -> Column:
    """Build the ``features`` array column, filling nulls with ``missing``."""
    filled = (coalesce(column.cast("double"), lit(missing)) for column in columns)
    return array(*filled).alias("features")


def vectorize_features(df: DataFrame) -> DataFrame:
    """Convert ``features`` from arrays to MLlib vectors."""
    return df.withColumn("features", array_to_vector(col("features")))


def log_ratio(value: Column, baseline: Column | float) -> Column:
    """Return a positive value's log ratio to a baseline as a label, clamping extreme ratios."""
    return log(clamp(value / baseline, 1e-4, 1e4))


def add_prior_examples(
    df: DataFrame, num_features: int, labels: Sequence[float] = (0.0,)
) -> DataFrame:
    """Add a near-zero-weight example per label so that fitting succeeds even on empty input."""
    prior_df = df.sparkSession.range(1, numPartitions=1).select(
        build_feature_array([lit(0)] * num_features),
        explode(lit(list(labels))).alias("label"),
        lit(1e-3).alias("weight"),
    )
    return vectorize_features(df.select("features", "label", "weight").union(prior_df))


def order_deterministically(
    df: DataFrame, key: str, max_rows: int | None = None
) -> DataFrame:
    """Partition and sort by a unique key, optionally sampling about ``max_rows`` rows by its hash.

    MLlib's random draws depend on partition and row order, so a deterministic layout is needed for
    the same rows and seed to produce the same model regardless of how the input files are split.
    """
    total = df.count()
    return partition_deterministically(
        df.filter(is_sampled(key, total, max_rows)), key, min(total, max_rows or total)
    )


def is_sampled(key: str, total: int, max_rows: int | None) -> Column:
    """Return a predicate that samples about ``max_rows`` of ``total`` rows by key hash."""
    return pmod(xxhash64(key), lit(total or 1)) < (max_rows or total)


def partition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition about ``num_rows`` rows by ``key`` and sort each partition by it."""
    return df.repartition(1 + num_rows // _PARTITION_ROWS, key).sortWithinPartitions(
        key
    )
