"""Sweep-line helpers that process each key's intervals in time order and split skewed keys.

The timelines of all keys are range-partitioned into blocks with roughly equal numbers of interval
starts. An interval is split only at block boundaries, so its duration adds no cost, and denser keys
get more blocks.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

CHUNK_ROWS = 100_000

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 8

# Block start boundaries, as sorted (key, time) pairs.
SplitPoints = list[tuple[int, int]]


def sample_split_points(intervals: DataFrame, key: str) -> SplitPoints:
    """Sample interval starts to choose a few split points per shuffle partition.

    The choice of split points affects only load balancing, not correctness.
    """
    num_partitions = int(
        intervals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    modulus = 1 + intervals.count() // (
        num_partitions * _BLOCKS_PER_PARTITION * _SAMPLES_PER_BLOCK
    )
    sample = intervals.select(key, "start").filter(
        xxhash64(key, "start") % modulus == 0
    )
    return sorted(map(tuple, sample.distinct().collect()))[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]


def partition_for_sweep(
    intervals: DataFrame, key: str, split_points: SplitPoints
) -> DataFrame:
    """Split intervals into ``low`` to ``high`` segments, partition by key and block, and sort."""
    bounds = lit(
        json.dumps([{"key": value, "time": time} for value, time in split_points])
    )
    bounds = from_json(bounds, "array<struct<key: bigint, time: bigint>>")
    steps = lit([1 << power for power in range(len(split_points).bit_length(), -1, -1)])

    def find_block(time: Column) -> Column:
        target = struct(col(key).alias("key"), time.alias("time"))
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(bounds, n + step - 1) <= target, n + step
            ).otherwise(n),
        )

    block = col("_block")
    low = when(block == col("_first"), col("start")).otherwise(
        get(bounds, block - 1).time
    )
    high = when(block == col("_last"), col("end")).otherwise(get(bounds, block).time)
    return (
        intervals.withColumns(
            {"_first": find_block(col("start")), "_last": find_block(col("end") - 1)}
        )
        .withColumn("_block", explode(sequence("_first", "_last")))
        .select(*intervals.columns, low.alias("low"), high.alias("high"), block)
        .repartition(key, block)
        .sortWithinPartitions(key, "low")
        .drop("_block")
    )


def compress_coordinates(
    segments: pa.RecordBatch, key: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's distinct times in (key, time) order, and each segment's low/high index."""
    keys = np.tile(segments[key].to_numpy(), 2)
    times = np.r_[segments["low"], segments["high"]]
    order = np.lexsort((times, keys))
    keys = keys[order]
    times = times[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (times[1:] != times[:-1])
    indices = np.empty_like(order)
    indices[order] = np.cumsum(is_new) - 1
    return times[is_new], indices[: len(segments)], indices[len(segments) :]


def active_interval_mask(
    segments: pa.RecordBatch, processed: pa.RecordBatch, key: str
) -> np.ndarray:
    """Return a mask of the segments that could still overlap a segment after ``processed``."""
    same_key = segments[key].to_numpy() == processed[key][-1].as_py()
    return same_key & (segments["high"].to_numpy() > processed["low"][-1].as_py())


def with_bounds(segments: pa.RecordBatch, **bounds: np.ndarray) -> pa.RecordBatch:
    """Return the segments with ``low``, ``high`` or both replaced."""
    columns = [bounds.get(name, segments[name]) for name in segments.schema.names]
    return pa.record_batch(columns, schema=segments.schema)
