"""Operations on time intervals stored in the integer columns ``start`` and ``end``.

Corrupt timestamps can produce intervals spanning centuries, and a single athlete can account for a
third of all intervals. These operations therefore avoid costs that grow with interval length or
quadratically with rows per key, unless the output itself does.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stridebook.functions.clock import slot
from stridebook.functions.values import sum_or_zero
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.session import setting
from stridebook.sinks.tables import materialize

_CELL_BATCH_SIZE = 2**16
# The smallest range join cells span 2^31 microseconds (about 36 minutes). Each subsequent level
# is 16 times wider.
_NARROWEST_BITS, _WIDENING_BITS = 31, 4


def split_by_cell(df: DataFrame, width: int) -> DataFrame:
    """Explode intervals into one row per ``cell``, with in-cell offsets ``low`` and ``high``.

    Intended for outputs that need a row per cell.
    """
    first_cell = slot(col("start"), width)
    last_cell = slot(col("end") - 1, width)
    # Explode in two stages so that a centuries-long interval never creates one huge array.
    batch_starts = sequence(first_cell, last_cell, lit(_CELL_BATCH_SIZE))
    cells = sequence("cell", least(col("cell") + (_CELL_BATCH_SIZE - 1), last_cell))
    cell_start = col("cell") * width
    return (
        df.withColumn("cell", explode(batch_starts))
        .withColumn("cell", explode(cells))
        .withColumn("low", greatest(col("start") - cell_start, lit(0)))
        .withColumn("high", least(col("end") - cell_start, lit(width)))
    )


def join_points_to_intervals(
    intervals: DataFrame, points: DataFrame, key: str
) -> DataFrame:
    """Range join intervals to points on ``key`` and ``start <= at < end``, in microseconds.

    Each interval uses the smallest cell width at which it spans at most 17 cells. Points are
    replicated to a wider level only for keys that have intervals at that level.
    """
    length = col("end") - col("start")
    bits = col("_bits")
    bit_widths = range(_NARROWEST_BITS, 64 - _WIDENING_BITS, _WIDENING_BITS)
    candidates = (
        when(shiftright(length, n + _WIDENING_BITS) == 0, n) for n in bit_widths
    )
    intervals = intervals.withColumn("_bits", coalesce(*candidates))
    wider_levels = intervals.filter(bits > _NARROWEST_BITS).select(key, bits).distinct()
    points = union_by_name(
        [
            points.withColumn("_bits", lit(_NARROWEST_BITS)),
            skew_join(points, wider_levels, [key]),
        ]
    )
    return (
        intervals.withColumn(
            "_cell", expr("explode(sequence(start >> _bits, (end - 1) >> _bits))")
        )
        .join(points.withColumn("_cell", expr("at >> _bits")), [key, "_bits", "_cell"])
        .filter("start <= at AND at < end")
        .drop("_bits", "_cell")
    )


def with_latest_ending_interval(
    df: DataFrame,
    event_time: Column,
    intervals: DataFrame,
    key: str,
    tiebreaker: str,
    summary: DataFrame | None = None,
    placed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``reach``, the key's latest-ending interval that starts at or before ``event_time``.

    ``reach`` is a struct of the interval's ``end`` and its payload columns. ``tiebreaker`` names a
    column that distinguishes rows with the same key and time.

    The input is shuffled once and never materialized. Range bounds sampled by hash split skewed
    keys into blocks, and each block is seeded with the maximum ``reach`` of the preceding blocks.
    Sampling takes one extra scan of ``df``, or of ``placed_like`` if given, which is a cheaper
    source of the same keys, times and tiebreakers. The choice of bounds does not affect the result.

    An optional ``summary`` with few rows per key is replicated to each of the key's blocks and
    left-joined on all shared columns. Within ``reuse_partitioning``, this join does not reshuffle
    the input.
    """
    payload = struct(
        "end",
        *(name for name in intervals.columns if name not in (key, "start", "end")),
    )
    starts = intervals.groupBy(key, col("start").alias("_at")).agg(
        F.max(payload).alias("_reach")
    )
    events = df.withColumn("_at", event_time)
    sample_source = (placed_like or df).withColumn("_at", event_time)
    num_bounds = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = broadcast(
        _sample_range_bounds(
            sample_source, key, _place(True, col(tiebreaker)), num_bounds
        )
    )

    def assign_blocks(input_df: DataFrame, sort_key: Column) -> DataFrame:
        block_id = when(isnotnull("_cuts"), _count_bounds_before(sort_key, num_bounds))
        with_bounds = input_df.filter(isnotnull(key)).join(bounds, key, "left")
        return with_bounds.withColumn("_block", zeroifnull(block_id))

    events = assign_blocks(events, _place(True, col(tiebreaker)))
    starts = assign_blocks(
        starts, _place(False, lit(None).cast(df.schema[tiebreaker].dataType))
    )
    block_seeds = (
        starts.groupBy(key, "_block", array_size("_cuts").alias("_last"))
        .agg(F.max("_reach").alias("_reach"))
        .filter("_block < _last")
        .select(
            key, "_reach", expr("explode(sequence(_block + 1, _last))").alias("_block")
        )
    )
    preceding_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_at", isnull("_reach"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The event time is derived from other columns, so recompute it instead of shuffling it.
    with_running_max = (
        union_by_name([events.drop("_at"), starts, block_seeds])
        .repartition(key, "_block")
        .withColumn("_at", when(isnull("_reach"), event_time).otherwise(col("_at")))
        .withColumn("_furthest", F.max("_reach").over(preceding_window))
    )
    enriched = with_running_max.filter("_reach IS NULL").select(
        *df.columns, col("_furthest").alias("reach"), "_block"
    )
    if summary is not None:
        blocks = explode(sequence(lit(0), zeroifnull(array_size("_cuts"))))
        replicated = summary.join(bounds, key, "left").select(
            *summary.columns, blocks.alias("_block")
        )
        join_keys = [name for name in replicated.columns if name in enriched.columns]
        enriched = enriched.join(replicated.hint("shuffle_hash"), join_keys, "left")
    return enriched.drop("_block")


def reuse_partitioning(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which data partitioned by a subset of the join keys is not reshuffled."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def _place(is_row: bool, tiebreaker: Column) -> Column:
    """Build a sort key that orders by time, with interval starts before data rows on ties."""
    return struct("_at", lit(is_row).alias("is_row"), tiebreaker.alias("tie_break"))


def _sample_range_bounds(
    df: DataFrame, key: str, sort_key: Column, num_bounds: int
) -> DataFrame:
    """Sample ``num_bounds`` rows and collect their sort keys into a sorted ``_cuts`` per key."""
    sample = (
        df.select(key, sort_key.alias("_cut"))
        .orderBy(xxhash64(key, "_cut"))
        .limit(num_bounds)
    )
    return materialize(
        sample.groupBy(key).agg(sort_array(collect_set("_cut")).alias("_cuts"))
    )


def _count_bounds_before(sort_key: Column, max_bounds: int) -> Column:
    """Count the ``_cuts`` below ``sort_key`` by binary search over up to ``max_bounds`` entries."""
    steps = lit([1 << power for power in reversed(range(max_bounds.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(get("_cuts", n + step - 1) < sort_key, n + step).otherwise(
            n
        ),
    )


def merge_intervals(
    df: DataFrame, key: str, max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals starting in the same slot of width ``max_gap`` always merge, so they are
    pre-aggregated. The window then processes at most one row per slot, however dense the input.
    """

    def merge_groups(input_df: DataFrame, group_id: Column) -> DataFrame:
        merged = input_df.groupBy(key, group_id.alias("_group")).agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(sum_or_zero(name).alias(name) for name in sum_cols),
        )
        return merged.drop("_group")

    window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_group_id = (
        merge_groups(df, slot(col("start"), max_gap))
        .withColumn("_opens", col("start") - max_gap > prev_max_end)
        .withColumn("_number", count_if("_opens").over(window))
    )
    return merge_groups(with_group_id, col("_number"))


def subtract_intervals(
    intervals: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the disjoint ranges covered by ``intervals`` but not by ``excluded``, per key."""
    tagged = union_by_name(
        [intervals.withColumn("open", lit(1)), excluded.withColumn("shut", lit(1))]
    )
    endpoints = tagged.withColumn("sign", explode(lit([1, -1])))
    depth_cols = ("open", "shut")
    window = Window.partitionBy(*keys).orderBy("start")
    return (
        endpoints.groupBy(*keys, expr("if(sign > 0, start, end)").alias("start"))
        .agg(*(sum_or_zero(col("sign") * col(name)).alias(name) for name in depth_cols))
        .select(
            *keys,
            "start",
            lead("start").over(window).alias("end"),
            *(F.sum(name).over(window).alias(name) for name in depth_cols),
        )
        .filter("open > 0 AND shut = 0")
        .drop(*depth_cols)
    )
