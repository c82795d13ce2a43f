"""Exact quantiles for groups of any size.

Spark's built-in exact percentile collects all of a group's distinct values in one task. This module
first builds a histogram of narrow buckets to locate the bucket containing each target rank, then
sorts only that bucket's distinct values. Null values are ignored; null keys form their own group.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, shiftright, struct, when

from stridebook.functions.values import magnitude_band

# Maps each output column to a function that computes its 1-based rank from the group size.
_Ranks = dict[str, Callable[[Column], Column]]

# Right shift applied to the bucket ID at each level of the coarse-to-fine search.
_BUCKET_SHIFTS = (12, 6, 0)

_MEDIAN_RANKS: _Ranks = {
    "_lower": lambda size: shiftright(size + 1, 1),
    "_upper": lambda size: shiftright(size, 1) + 1,
}


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: dict[str, int]
) -> DataFrame:
    """Return each group's ``size`` and the given percentiles, using the nearest-rank method."""
    ranks = {
        name: lambda size, percent=percent: ceil(size * percent / 100)
        for name, percent in percentiles.items()
    }
    return _values_at_ranks(df, keys, value, lit(1), ranks)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, copies: Column | None = None
) -> DataFrame:
    """Return each group's ``size`` and ``median``. ``copies`` is an optional frequency weight."""
    copies = lit(1) if copies is None else copies
    return _average_middle_values(
        _values_at_ranks(df, keys, value, copies, _MEDIAN_RANKS)
    )


def expanding_median(
    df: DataFrame, keys: Sequence[str], date_col: str, value: Column, cutoffs: DataFrame
) -> DataFrame:
    """Return each group's ``size`` and ``median`` up to and including each of its cutoff dates.

    ``cutoffs`` must contain distinct rows of the keys and ``cutoff``. For each cutoff, the search
    finds the coarse bucket containing the median and then refines only within that bucket. The cost
    per cutoff is therefore independent of the group's row count and number of fine buckets.
    """
    keys, cutoff_keys = list(keys), [*keys, "cutoff"]
    counts = _count_values(df, [*keys, date_col], value, lit(1))
    targets = _init_rank_search(cutoffs).withColumn("_band", lit(0))
    parent = lit(0).cast("long")
    for shift in _BUCKET_SHIFTS:
        bucket = shiftright("_band", shift)
        bucket_keys = [*keys, "_outer", "_band"]
        daily = counts.withColumns({"_outer": parent, "_band": bucket}).groupBy(
            *bucket_keys, date_col
        )
        daily = daily.agg(F.sum("_count").alias("_count"))
        parent_targets = targets.withColumnRenamed("_band", "_outer")
        probes = (
            daily.select(*bucket_keys)
            .distinct()
            .join(parent_targets, [*keys, "_outer"])
        )
        cumulative_window = Window.partitionBy(*bucket_keys).orderBy(
            coalesce(date_col, "cutoff")
        )
        buckets = (
            daily.unionByName(probes, allowMissingColumns=True)
            .withColumn("_count", F.sum("_count").over(cumulative_window))
            .filter("cutoff IS NOT NULL AND _count IS NOT NULL")
        )
        targets = _find_rank_buckets(
            buckets, [*cutoff_keys, "_outer"], _MEDIAN_RANKS
        ).drop("_outer")
        parent = bucket
    candidates = (
        counts.join(targets, [*keys, "_band"])
        .filter(col(date_col) <= col("cutoff"))
        .groupBy(*cutoff_keys, "_band", "_below", "size", "_value")
        .agg(F.sum("_count").alias("_count"))
    )
    return _average_middle_values(
        _select_rank_values(candidates, cutoff_keys, _MEDIAN_RANKS)
    )


def _values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, copies: Column, ranks: _Ranks
) -> DataFrame:
    # Pack the keys into a struct to make the join null-safe.
    counts = _count_values(
        df.withColumn("_group", struct(*keys)), ["_group"], value, copies
    )
    buckets = counts.groupBy("_group", "_band").agg(F.sum("_count").alias("_count"))
    candidates = counts.join(
        _find_rank_buckets(_init_rank_search(buckets), ["_group"], ranks),
        ["_group", "_band"],
    )
    return _select_rank_values(candidates, ["_group"], ranks).select(
        "_group.*", "size", *ranks
    )


def _count_values(
    df: DataFrame, keys: list[str], value: Column, copies: Column
) -> DataFrame:
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("_value"))
        .agg(F.sum(copies).alias("_count"))
        .withColumn("_band", coalesce(magnitude_band(col("_value")), lit(0)))
    )


def _init_rank_search(df: DataFrame) -> DataFrame:
    """Initialise the search state with a zero rank offset and an unknown (null) group size."""
    return df.withColumns({"_below": lit(0), "size": lit(None).cast("long")})


def _find_rank_buckets(buckets: DataFrame, keys: list[str], ranks: _Ranks) -> DataFrame:
    """Return the buckets containing a target rank, with the number of values below each."""
    window = Window.partitionBy(*keys)
    offset = col("_below")
    count = col("_count")
    size = col("size")
    with_offsets = buckets.withColumns(
        {
            "size": coalesce(size, F.sum(count).over(window)),
            "_below": offset + F.sum(count).over(window.orderBy("_band")) - count,
        }
    )
    rank_filters = [
        rank_fn(size).between(offset + 1, offset + count) for rank_fn in ranks.values()
    ]
    return with_offsets.filter(reduce(or_, rank_filters)).select(
        *keys, "_band", "_below", "size"
    )


def _select_rank_values(
    candidates: DataFrame, keys: list[str], ranks: _Ranks
) -> DataFrame:
    window = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked = candidates.withColumn(
        "_reached", col("_below") + F.sum("_count").over(window)
    )
    agg_exprs = [
        F.min(when(col("_reached") >= rank_fn(col("size")), col("_value"))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return ranked.groupBy(*keys, "size").agg(*agg_exprs)


def _average_middle_values(df: DataFrame) -> DataFrame:
    median = (col("_lower").cast("double") + col("_upper")) / 2
    return df.withColumn("median", median).drop(*_MEDIAN_RANKS)
