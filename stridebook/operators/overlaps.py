"""Aggregate the intervals that overlap each period, without a pairwise join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stridebook.operators import sweeps
from stridebook.operators.frames import union_by_name


def aggregate_overlaps(
    periods: DataFrame,
    spans: DataFrame,
    key: str,
    value_col: str,
    chunk_rows: int = sweeps.CHUNK_ROWS,
) -> DataFrame:
    """Aggregate the spans with the same key that overlap each distinct period.

    ``overlaps`` is the number of spans, and ``inside`` is the sum of their ``value_col``, prorated
    by the fraction of each span within the period. Sums use only addition, never differences of
    running totals, so even a huge span cannot affect a period that it does not overlap.
    """
    period_cols = [key, "start", "end"]
    rate = F.sum(value_col) / (col("end") - col("start"))
    distinct_dfs = [
        periods.select(
            *period_cols, lit(0.0).alias("rate"), lit(0).alias("spans")
        ).distinct(),
        spans.groupBy(*period_cols).agg(rate.alias("rate"), count("*").alias("spans")),
    ]
    split_points = sweeps.sample_split_points(
        union_by_name(df.select(*period_cols) for df in (periods, spans)), key
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _aggregate_chunk(chunk, key)
            for chunk in _iter_independent_chunks(batches, key, chunk_rows)
        )

    return (
        sweeps.partition_for_sweep(union_by_name(distinct_dfs), key, split_points)
        .mapInArrow(
            sweep, f"{key} long, start long, end long, overlaps long, inside double"
        )
        .groupBy(*period_cols)
        .agg(*(F.sum(name).alias(name) for name in ("overlaps", "inside")))
    )


def _iter_independent_chunks(
    batches: Iterator[pa.RecordBatch], key: str, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks that can be processed independently, splitting segments at chunk boundaries."""
    buffer, num_new, num_carried = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_new += len(batch)
        if num_new >= max(chunk_rows, num_carried):
            segments = pa.concat_batches(buffer)
            boundary = batch["low"][-1].as_py()
            is_active = sweeps.active_interval_mask(segments, batch, key)
            high = np.where(is_active, boundary, segments["high"])
            yield sweeps.with_bounds(segments, high=high).filter(
                segments["low"].to_numpy() < high
            )
            carryover = sweeps.with_bounds(
                segments, low=np.full(len(segments), boundary)
            ).filter(is_active)
            buffer = [carryover]
            num_new = 0
            num_carried = len(carryover)
    if buffer:
        yield pa.concat_batches(buffer)


def _aggregate_chunk(segments: pa.RecordBatch, key: str) -> pa.RecordBatch:
    times, starts, stops = sweeps.compress_coordinates(segments, key)
    span_counts = segments["spans"].to_numpy()
    is_first = segments["low"].to_numpy() == segments["start"].to_numpy()
    is_period = span_counts == 0

    def count_before(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.r_[
            0, np.bincount(indices, counts, len(times)).astype(np.int64).cumsum()
        ]

    # Count each overlap once, in the segment containing the later of the period and span starts.
    intersecting = (
        count_before(starts, span_counts)[stops]
        - count_before(stops, span_counts)[starts + 1]
    )
    num_started = count_before(starts, span_counts * is_first)
    overlaps = np.where(
        is_first, intersecting, num_started[stops] - num_started[starts]
    )

    with np.errstate(invalid="ignore", over="ignore"):
        rates = _covering_sums(starts, stops, segments["rate"].to_numpy(), len(times))
        prorated = _range_sums(
            starts[is_period], stops[is_period], rates[:-1] * np.diff(times)
        )
    totals = segments.select([key, "start", "end"]).append_column(
        "overlaps", pa.array(overlaps)
    )
    return totals.filter(is_period).append_column("inside", pa.array(prorated))


def _decompose_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Decompose ranges into disjoint blocks with power-of-two widths.

    Returns a tuple of (width, range indices, block starts) for each width.
    """
    sizes, blocks = stops - starts, []
    for width in (
        1 << power for power in range(int(sizes.max(initial=0)).bit_length())
    ):
        range_idx = np.flatnonzero(sizes & width)
        blocks.append(
            (width, range_idx, starts[range_idx] + (sizes[range_idx] & (width - 1)))
        )
    return blocks


def _covering_sums(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Sum the values of the ranges that cover each position."""
    sums = np.zeros(size)
    for width, range_idx, block_starts in reversed(_decompose_ranges(starts, stops)):
        sums += np.bincount(block_starts, values[range_idx], size)
        if half := width // 2:
            sums[half:] = sums[half:] + sums[:-half]
    return sums


def _range_sums(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum ``values[start:stop]`` for each range."""
    sums = np.zeros(len(starts))
    for width, range_idx, block_starts in _decompose_ranges(starts, stops):
        sums[range_idx] += values[block_starts]
        values = values[:-width] + values[width:]
    return sums
