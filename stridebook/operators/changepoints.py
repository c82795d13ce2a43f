"""Changepoint detection for short series using optimal partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_TIE_TOLERANCE = 1e-9


def find_segment_bounds(series: Column, penalty: float) -> Column:
    """Return the optimal segment boundaries for an array of n doubles, including 0 and n.

    The cost is the sum of squared deviations from each segment's mean, plus ``penalty`` per
    segment. Ties are broken by fewest segments, then earliest changepoints.
    """

    @pandas_udf("array<int>")
    def bounds(batch: pd.Series) -> pd.Series:
        group_bounds = [
            pd.Series(
                _optimal_partitioning(np.stack(length_group.array), penalty),
                length_group.index,
            )
            for _, length_group in batch.groupby(batch.map(len))
        ]
        return pd.concat(group_bounds).sort_index()

    return bounds(series)


def _optimal_partitioning(series: np.ndarray, penalty: float) -> list[list[int]]:
    """Run optimal partitioning (Jackson et al., 2005) backwards, vectorised across rows."""
    num_rows, num_points = series.shape
    row_indices = np.arange(num_rows)
    cost = np.zeros((num_rows, num_points + 1))
    segment_counts = np.zeros((num_rows, num_points + 1), int)
    next_bound = np.zeros((num_rows, num_points), int)
    for start in reversed(range(num_points)):
        shifted_suffix = series[:, start:] - series[:, [start]]
        lengths = np.arange(1, num_points - start + 1)
        sse = (
            np.cumsum(shifted_suffix**2, axis=1)
            - np.cumsum(shifted_suffix, axis=1) ** 2 / lengths
        )
        candidate_costs = sse + penalty + cost[:, start + 1 :]
        is_min_cost = (
            candidate_costs
            <= candidate_costs.min(axis=1, keepdims=True) + _TIE_TOLERANCE
        )
        best_index = np.where(
            is_min_cost, segment_counts[:, start + 1 :], num_points
        ).argmin(axis=1)
        next_bound[:, start] = start + 1 + best_index
        cost[:, start] = candidate_costs[row_indices, best_index]
        segment_counts[:, start] = segment_counts[row_indices, next_bound[:, start]] + 1

    def reconstruct_bounds(pointers: list[int]) -> list[int]:
        bounds = [0]
        while bounds[-1] < num_points:
            bounds.append(pointers[bounds[-1]])
        return bounds

    return [reconstruct_bounds(pointers) for pointers in next_bound.tolist()]
