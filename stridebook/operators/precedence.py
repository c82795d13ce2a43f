"""Resolve overlaps by keeping the highest-priority interval at each point in time."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stridebook.operators import sweeps

# Pairs of column name and sort direction ('ascending' or 'descending'). Nulls sort last.
SortKeys = Sequence[tuple[str, str]]


def resolve_by_precedence(
    intervals: DataFrame,
    key: str,
    precedence: SortKeys,
    split_points: sweeps.SplitPoints,
    chunk_rows: int = sweeps.CHUNK_ROWS,
) -> DataFrame:
    """Return the segments (``low`` to ``high``) where each interval has top priority for its key.

    Spark partitions the intervals at the split points and sorts them. Each task processes its
    segments in chunks and carries over only those that a later segment could still override, so
    memory usage does not grow with overlap depth.
    """
    segments = sweeps.partition_for_sweep(intervals, key, split_points).drop(
        "start", "end"
    )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_new, num_carried = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_new += batch.num_rows
            if num_new >= max(chunk_rows, num_carried):
                resolved = _resolve_batch(pa.concat_batches(buffer), key, precedence)
                is_active = sweeps.active_interval_mask(resolved, batch, key)
                yield resolved.filter(~is_active)
                buffer = [resolved.filter(is_active)]
                num_new = 0
                num_carried = int(is_active.sum())
        if num_new or num_carried:
            yield _resolve_batch(pa.concat_batches(buffer), key, precedence)

    return segments.mapInArrow(resolve_partition, segments.schema)


def _resolve_batch(
    segments: pa.RecordBatch, key: str, precedence: SortKeys
) -> pa.RecordBatch:
    """Resolve overlapping segments by precedence for all keys in a batch at once."""
    times, starts, stops = sweeps.compress_coordinates(segments, key)
    sorted_idx = (
        pc.sort_indices(segments, sort_keys=precedence).to_numpy().astype(np.int64)
    )
    best_rank = _min_covering_index(starts[sorted_idx], stops[sorted_idx], len(times))

    change_points = np.flatnonzero(np.diff(best_rank, prepend=-1))
    is_covered = best_rank[change_points[:-1]] < len(sorted_idx)
    low_idx = change_points[:-1][is_covered]
    high_idx = change_points[1:][is_covered]
    selected = segments.take(sorted_idx[best_rank[low_idx]])
    return sweeps.with_bounds(selected, low=times[low_idx], high=times[high_idx])


def _min_covering_index(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest i with ``starts[i] <= position < stops[i]`` for each position.

    Uncovered positions get ``len(starts)``. Each range is the union of two blocks of power-of-two
    length. Blocks are applied longest first and halved at each level, which takes log(size) array
    passes regardless of overlap depth.
    """
    min_idx = np.full(size, len(starts))
    powers = np.frexp(stops - starts)[1] - 1
    for power in range(int(powers.max()), -1, -1):
        range_idx = np.flatnonzero(powers == power)
        np.minimum.at(min_idx, starts[range_idx], range_idx)
        np.minimum.at(min_idx, stops[range_idx] - (1 << power), range_idx)
        if half := (1 << power) // 2:
            min_idx[half:] = np.minimum(min_idx[half:], min_idx[:-half])
    return min_idx
