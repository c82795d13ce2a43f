"""Approximate nearest neighbour search over sparse vectors, using Euclidean distance.

Points are recursively clustered around random pivots until every cluster (``region``) is small. The
first splits assign each point to several of its nearest pivots, so that neighbours across a cluster
boundary are still compared. An exact search within each cluster then emits the top k candidates per
point. The cost scales linearly with the number of points, and the points per task are bounded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stridebook.operators.frames import anti_join, skew_join, union_by_name
from stridebook.operators.ranking import top_n_per_group
from stridebook.sinks.tables import materialize

_POINT_COLUMNS = ["id", "axes", "values"]
_MAX_CLUSTER_POINTS = 2048
_CHUNK_POINTS = 20_000
# Maximum number of clusters per split. Clusters that are still too large are split again.
_FAN_OUT = 512
# Larger values would overflow the squared distances, leaving the nearest point undefined.
_MAX_ABS_VALUE = 1e100
# Number of pivots each point is assigned to in the first splits. Later splits use one.
_OVERLAPS = (6, 2)


def nearest_neighbours(
    points: DataFrame, k: int, region_points: int = _MAX_CLUSTER_POINTS
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each point.

    Each point has a bigint ``id`` and non-zero ``values`` at the integer indices in ``axes``.
    Returns ``id``, ``rank``, ``peer`` (the neighbour's ID) and ``gap`` (the exact distance).
    """
    members = materialize(
        points.select(*_POINT_COLUMNS, lit(0).cast("long").alias("region"))
    )
    # Added as candidates to every cluster so that even a singleton gets enough neighbours.
    fallback_points = (
        members.select(*_POINT_COLUMNS).orderBy("id").limit(k + 1).toArrow()
    )

    def count_by_cluster(df: DataFrame) -> DataFrame:
        return df.groupBy("region").agg(count("*").alias("size"))

    leaves, oversized = [], count_by_cluster(members)
    while not (leaves and oversized.isEmpty()):
        to_split = skew_join(members, oversized, ["region"], spread_by="id")
        members = materialize(_split_clusters(to_split, len(leaves) + 1, region_points))
        oversized = materialize(
            count_by_cluster(members).filter(col("size") > region_points)
        )
        leaves.append(anti_join(members, oversized.select("region")))

    def search(cluster: pa.Table) -> pa.Table:
        return _search_cluster(cluster.select(_POINT_COLUMNS), fallback_points, k)

    candidates = (
        union_by_name(leaves)
        .groupBy("region")
        .applyInArrow(search, "id long, peer long, gap double")
    )
    unique_pairs = (
        candidates.repartition("id")
        .groupBy("id", "peer")
        .agg(F.min("gap").alias("gap"))
    )
    top_k = top_n_per_group(unique_pairs, ["id"], [asc("gap"), asc("peer")], k, "rank")
    return top_k.select("id", "rank", "peer", "gap")


def _split_clusters(members: DataFrame, depth: int, region_points: int) -> DataFrame:
    """Split oversized clusters into smaller ones, one per sampled pivot."""
    pivots_per_point = _OVERLAPS[depth - 1] if depth <= len(_OVERLAPS) else 1
    point_hash = xxhash64("id", "region")
    num_chunks = ceil(col("size") / _CHUNK_POINTS)
    pivots = (
        top_n_per_group(members, ["region"], [point_hash], _FAN_OUT, "pivot_no")
        .filter(
            col("pivot_no") <= 4 * pivots_per_point * ceil(col("size") / region_points)
        )
        .withColumn("chunk", explode(sequence(lit(0), num_chunks - 1)))
    )
    schema = members.select(*_POINT_COLUMNS, "region", col("id").alias("pivot")).schema

    def assign_chunk(chunk: pa.Table) -> pa.Table:
        return _assign_pivots(chunk, pivots_per_point)

    return (
        union_by_name(
            [members.withColumn("chunk", pmod(point_hash, num_chunks)), pivots]
        )
        .groupBy("region", "chunk")
        .applyInArrow(assign_chunk, schema)
        .select(*_POINT_COLUMNS, xxhash64("region", "pivot").alias("region"))
    )


def _assign_pivots(chunk: pa.Table, pivots_per_point: int) -> pa.Table:
    chunk = chunk.sort_by("id")
    vectors = _to_dense_matrix(chunk)
    is_pivot = chunk["pivot_no"].is_valid().to_numpy()
    point_idx = np.flatnonzero(~is_pivot)
    pivot_idx = np.flatnonzero(is_pivot)
    sq_dists = _squared_distances(vectors[point_idx], vectors[pivot_idx])
    # Break ties with deterministic jitter to spread duplicate points across identical pivots.
    jitter = np.random.default_rng(abs(chunk["region"][0].as_py())).random(
        sq_dists.shape
    )
    nearest = _smallest_k_indices(
        sq_dists + 1e-9 * (1 + np.abs(sq_dists)) * jitter, pivots_per_point
    )
    assigned = chunk.select([*_POINT_COLUMNS, "region"]).take(
        np.repeat(point_idx, nearest.shape[1])
    )
    return assigned.append_column("pivot", chunk["id"].take(pivot_idx[nearest].ravel()))


def _search_cluster(cluster: pa.Table, fallback_points: pa.Table, k: int) -> pa.Table:
    extra_points = fallback_points.filter(
        pc.invert(pc.is_in(fallback_points["id"], cluster["id"]))
    )
    candidates = pa.concat_tables(
        [cluster.sort_by("id"), extra_points.cast(cluster.schema)]
    )
    vectors = _to_dense_matrix(candidates)
    ids = candidates["id"].to_numpy()
    sq_dists = _squared_distances(vectors[: len(cluster)], vectors)
    np.fill_diagonal(sq_dists, np.inf)
    nearest = _smallest_k_indices(sq_dists, min(k, len(candidates) - 1))
    query_idx = np.repeat(np.arange(len(cluster)), nearest.shape[1])
    neighbour_idx = nearest.ravel()
    distances = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    return pa.table(
        {"id": ids[query_idx], "peer": ids[neighbour_idx], "gap": distances}
    )


def _to_dense_matrix(points: pa.Table) -> np.ndarray:
    """Convert sparse vectors to rows of a dense matrix, omitting unused dimensions."""
    axes = points["axes"].combine_chunks()
    used_axes, col_idx = np.unique(axes.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(points), len(used_axes)))
    matrix[pc.list_parent_indices(axes).to_numpy(), col_idx] = pc.list_flatten(
        points["values"]
    )
    return matrix


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = (
        matrix.clip(-_MAX_ABS_VALUE, _MAX_ABS_VALUE) for matrix in (left, right)
    )
    sq_dists = left @ (-2 * right.T)
    sq_dists += (left * left).sum(axis=1)[:, None]
    sq_dists += (right * right).sum(axis=1)
    return sq_dists


def _smallest_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, or all indices if there are fewer."""
    return np.argpartition(matrix, min(k, matrix.shape[1] - 1), axis=1)[:, :k]
