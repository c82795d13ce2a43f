"""Running aggregates over groups of any size.

A standard window sorts each group in a single task. This module first range-partitions rows into
*blocks* of roughly equal size, regardless of group boundaries. Rows are sorted only within their
block, and the contribution of a group's earlier blocks comes from one partial aggregate per block.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from stridebook.sinks.tables import materialize

BLOCK_COLUMN = "_block"


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


# Maps each name to its aggregate function and the function that merges two partial results.
_AGGREGATES = {
    "max": (F.max, greatest),
    "min": (F.min, least),
    "sum": (F.sum, _null_safe_add),
}


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``BLOCK_COLUMN``.

    IDs are non-decreasing along ``order``, with at most one block per shuffle partition. Spark
    resamples the range bounds on each evaluation, so the result is materialized to keep IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_running_aggregate(
    df: DataFrame,
    agg_name: Literal["max", "min", "sum"],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add aggregates over each group's earlier rows (``preceding``) and all its rows (``overall``).

    For the first row, ``preceding`` is 0 for a sum and null otherwise. Taking the max of a struct
    that starts with the order columns returns the previous row, so this also supports lags and
    as-of joins. Keys must not be null. All columns are materialized, so select only those needed.
    """
    agg_fn, merge_fn = _AGGREGATES[agg_name]
    input_cols = df.columns
    block_keys = [*keys, BLOCK_COLUMN]
    df = assign_range_blocks(df, [*keys, *order]).withColumn("_value", value)

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return agg_fn("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_aggregates = (
        df.groupBy(*block_keys)
        .agg(agg_fn("_value").alias("_value"))
        .select(
            *block_keys,
            aggregate_preceding(keys, BLOCK_COLUMN).alias("_carried"),
            agg_fn("_value").over(Window.partitionBy(*keys)).alias("overall"),
        )
    )
    preceding = merge_fn(col("_carried"), col("_within")).alias("preceding")
    within_block = df.withColumn("_within", aggregate_preceding(block_keys, *order))
    return within_block.join(block_aggregates, block_keys).select(
        *input_cols, preceding, "overall"
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number within each group, equivalent to ``row_number``."""
    with_counts = with_running_aggregate(df, "sum", lit(1), keys=keys, order=order)
    return with_counts.withColumn(output_col, col("preceding") + 1).drop(
        "preceding", "overall"
    )
