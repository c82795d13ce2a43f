"""DataFrame union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

# Row limit for broadcasting a narrow DataFrame to avoid shuffling a much wider one.
BROADCAST_ROWS = 500_000

# Skew detection: the sampling fraction, and the minimum share of rows that makes a key hot.
_SAMPLED_SHARE, _CROWDED_SHARE = 0.02, 0.02


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all its columns."""
    return df.join(keys_df, keys_df.columns, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, joining on all its columns."""
    return df.join(keys_df, keys_df.columns, "anti")


def skew_join(
    skewed_df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame with skewed keys to a summary that has few rows per key.

    Spark splits a skewed partition across tasks only if the join does not share a shuffle with the
    aggregation that produced the summary or with a downstream one. Adding the keys' hash to the
    join keys forces separate shuffles. A small summary is still broadcast.

    Spark also detects skew by compressed size, so it misses hot keys made up of duplicate rows.
    With ``spread_by``, a column that distinguishes rows within a key (or '*' for all columns), hot
    keys are detected in an extra pass and salted. There are at most 50, and only their summary
    rows are replicated. That pass reads ``key_source_df`` if given, a cheaper source of the same
    keys as ``skewed_df``.
    """
    skewed_df, summary_df = (
        df.withColumn("_hash", xxhash64(*join_keys)) for df in (skewed_df, summary_df)
    )
    if spread_by:
        key_hashes = (key_source_df or skewed_df).select(
            xxhash64(*join_keys).alias("_hash")
        )
        (hot_key_hashes,) = (
            key_hashes.sample(_SAMPLED_SHARE, 0)
            .freqItems(["_hash"], _CROWDED_SHARE)
            .first()
        )
        num_partitions = int(
            skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = when(col("_hash").isin(hot_key_hashes), num_partitions).otherwise(1)
        skewed_df = skewed_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        summary_df = summary_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        join_keys = [*join_keys, "_salt"]
    return skewed_df.join(summary_df, ["_hash", *join_keys], how).drop("_hash", "_salt")
