"""Exact Jaccard self-join on word shingles, returning document clusters or all similar pairs.

1. Identical sets are deduplicated: each gets an edge to one representative, and only the
   representatives are searched.
2. Two sets can match only if they share one of their rarest shingles (the prefix filter). Each such
   shingle assigns its sets to a bucket, keyed by the first set that contains it (``home``).
   Near-duplicates share most of their buckets, so each set is replicated only a few times.
3. Within a bucket, every set is a T-occurrence query against an inverted index of the smaller sets.
   Sets already in its component are skipped, so a large cluster costs one edge per member rather
   than one per pair.
4. Oversized buckets are split into tiles. Members left outside the bucket's largest component are
   then compared with every tile, so no edge between components is missed.

``find_similar_pairs`` skips nothing in the last two steps, so it returns every edge between
distinct sets.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridebook.llm.batches import elements, run_offsets, align_batches_by_key
from stridebook.llm.distributing import BLOCK_BYTES, retrying_stalls, store
from stridebook.llm.divide_skip import InvertedIndex
from stridebook.llm.shingles import build_ranked_sets
from stridebook.operators.components import connected_components
from stridebook.operators.frames import skew_join, union_by_name

TILE_SHINGLES = 100_000

_EDGES_SCHEMA = "doc_id bigint, peer bigint"
_EDGES_PER_BATCH = 50_000
# A grid replicates each set once per tile of the other side, so its tiles are scaled by this factor.
_GRID_TILES = 5
# Fixed overhead added to each set's shingle count, which bounds the number of sets per tile.
_SET_WEIGHT = 256


def cluster_similar_docs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum ID) per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match when the Jaccard
    similarity of their shingle sets is at least ``threshold``. A text with too few words forms a
    single shingle. Null or blank texts have no shingles and never match, nor do rows with a null
    ``doc_id``. Rows that share a ``doc_id`` belong to the same component. Other columns are
    ignored. Shingles are compared by 64-bit hash. ``tile_shingles`` and ``block_bytes`` bound
    per-task memory and do not affect the result.
    """
    least = _as_fraction(threshold)
    sets = _materialize_shingle_sets(docs, shingle_words, least, block_bytes)
    valid_sets, representatives, duplicate_edges = _deduplicate_sets(sets)
    members = store(_assign_buckets(valid_sets, representatives, least, tile_shingles))
    find_edges = partial(_find_spanning_edges, least=least)
    edges = _search_cells(valid_sets, _assign_tiles(members), find_edges, _EDGES_SCHEMA)
    passes = [connected_components(store(union_by_name([edges, duplicate_edges])))]
    oversized = members.filter("tiles > 1")
    if not oversized.isEmpty():
        cells = _build_cross_tile_cells(
            _add_component_labels(oversized, passes), tile_shingles
        )
        passes.append(
            connected_components(
                _search_cells(valid_sets, cells, find_edges, _EDGES_SCHEMA)
            )
        )
    return _add_component_labels(sets, passes).select(
        "doc_id", "n_shingles", col("label").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, ``peer`` (the smaller ID) and ``jaccard``.

    Matching follows ``cluster_similar_docs``. Documents with identical sets are paired only with
    their representative, which replaces them in all other pairs. A group of near-duplicates still
    produces a very large number of pairs, so prefer clustering unless you need the pairs.
    """
    least = _as_fraction(threshold)
    valid_sets, representatives, duplicate_edges = _deduplicate_sets(
        _materialize_shingle_sets(docs, shingle_words, least, block_bytes)
    )
    members = _add_component_labels(
        store(_assign_buckets(valid_sets, representatives, least, tile_shingles)), []
    )
    cells = _build_grid_cells(
        members, members.filter("indexed"), ["home"], tile_shingles
    )
    edges = _search_cells(
        valid_sets,
        cells,
        partial(_find_all_edges, least=least),
        f"{_EDGES_SCHEMA}, jaccard double",
    )
    # Deduplicate, since the same pair can be found in several buckets.
    return (
        union_by_name([edges, duplicate_edges.withColumn("jaccard", lit(1.0))])
        .filter("doc_id > peer")
        .distinct()
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _materialize_shingle_sets(
    docs: DataFrame, shingle_words: int, least: Fraction, block_bytes: int
) -> DataFrame:
    with retrying_stalls(docs.sparkSession, block_bytes):
        return store(build_ranked_sets(docs, shingle_words, least, block_bytes))


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid sets, a representative per digest, and edges to those representatives."""
    valid_sets = sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    representatives = valid_sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    peers = representatives.withColumnRenamed("doc_id", "peer")
    duplicate_edges = skew_join(valid_sets, peers, ["digest"], spread_by="doc_id")
    return valid_sets, representatives, duplicate_edges.select("doc_id", "peer")


def _add_component_labels(df: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Add ``label``, the minimum ID in each row's component after applying ``passes`` in order."""
    df = df.withColumn("label", col("doc_id"))
    for roots in passes:
        df = skew_join(df, roots.withColumnRenamed("node", "label"), ["label"], "left")
        df = df.withColumn("label", coalesce("root", "label")).drop("root")
    return df


def _tile_count(tile_shingles: int, condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("n_shingles") + _SET_WEIGHT)) / tile_shingles)


def _assign_buckets(
    sets: DataFrame, representatives: DataFrame, least: Fraction, tile_shingles: int
) -> DataFrame:
    """Assign distinct sets to buckets (``home``), with an ``indexed`` flag and ``tiles`` count."""

    def prefix_size(overlap: Fraction) -> Column:
        min_overlap_sql = (
            f"(n_shingles * {overlap.numerator} - 1) DIV {overlap.denominator} + 1"
        )
        return (size("shared") - expr(min_overlap_sql) + 1).cast("int")

    # Indexed sets are queried by larger sets, which need more overlap, so a shorter prefix suffices.
    prefixes = sets.select(
        "digest",
        "doc_id",
        "n_shingles",
        size("shared").alias("n_shared"),
        F.slice("shared", 1, prefix_size(least)).alias("prefix"),
        prefix_size(2 * least / (1 + least)).alias("n_indexed"),
    ).join(representatives, ["digest", "doc_id"], "semi")
    prefix_shingles = prefixes.select(
        "*", posexplode("prefix").alias("place", "shingle")
    ).select(
        "doc_id",
        "n_shingles",
        "shingle",
        expr("place < n_indexed").alias("indexed"),
        expr("bigint(n_shared - place)").alias("most_overlap"),
    )
    buckets = (
        prefix_shingles.filter("indexed")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("home"))
    )
    members = store(
        skew_join(prefix_shingles, buckets, ["shingle"], spread_by="doc_id")
        .groupBy("home", "doc_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_shingles", "indexed", "most_overlap")
            )
        )
    )
    bucket_stats = members.groupBy("home").agg(
        count("*").alias("sets"),
        F.min(when(col("indexed"), col("n_shingles"))).alias("smallest"),
        _tile_count(tile_shingles, lit(True)).alias("tiles"),
    )
    # Positional filter: a pair only needs comparing in the bucket of its rarest common shingle.
    # Prune sets with too few shingles from that position on to match even the bucket's smallest set.
    numerator, denominator = (least / (1 + least)).as_integer_ratio()
    return (
        skew_join(
            members, bucket_stats.filter("sets > 1"), ["home"], spread_by="doc_id"
        )
        .filter(
            f"most_overlap * {denominator} >= (n_shingles + smallest) * {numerator}"
        )
        .select("home", "doc_id", "n_shingles", "indexed", "tiles")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition buckets into tiles, replicating the ``home`` set to each to connect them."""
    all_tiles = sequence(lit(0), col("tiles") - 1)
    hashed_tile = pmod(xxhash64("doc_id"), "tiles")
    tiles = when(col("doc_id") == col("home"), all_tiles).otherwise(array(hashed_tile))
    return members.withColumn("tile", explode(tiles)).select(
        xxhash64("home", "tile").alias("cell"),
        "doc_id",
        col("doc_id").alias("label"),
        lit(True).alias("asks"),
        "indexed",
    )


def _build_cross_tile_cells(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build cells that compare each outlier with all members of its bucket.

    An outlier is a member outside its bucket's largest component. In one grid of cells the outliers
    query all indexed members; in the other, the largest component queries the outliers.
    """
    component_sizes = members.groupBy("home", "label").count()
    largest = component_sizes.groupBy("home").agg(
        F.max(struct("count", "label")).label.alias("largest")
    )
    members = store(skew_join(members, largest, ["home"], spread_by="doc_id"))
    is_outlier = col("label") != col("largest")
    grid_flag = explode(when(is_outlier, lit([True, False])).otherwise(lit([True])))
    indexed_sets = members.filter("indexed").withColumn("strays_ask", grid_flag)
    query_sets = members.withColumn("strays_ask", is_outlier)
    return _build_grid_cells(
        query_sets, indexed_sets, ["home", "strays_ask"], tile_shingles
    )


def _build_grid_cells(
    query_sets: DataFrame,
    indexed_sets: DataFrame,
    grid_keys: list[str],
    tile_shingles: int,
) -> DataFrame:
    """Build one cell per (query tile, indexed tile) pair within each ``grid_keys`` group."""
    members = union_by_name(
        [
            query_sets.withColumn("asks", lit(True)),
            indexed_sets.withColumn("asks", lit(False)),
        ]
    )
    is_query = col("asks")
    grid_shapes = members.groupBy(*grid_keys).agg(
        _tile_count(_GRID_TILES * tile_shingles, is_query).alias("height"),
        _tile_count(_GRID_TILES * tile_shingles, ~is_query).alias("width"),
    )
    replica_idx = explode(sequence(lit(0), expr("IF(asks, width, height) - 1")))
    row = when(is_query, pmod(xxhash64("doc_id"), "height")).otherwise(col("along"))
    column = when(is_query, col("along")).otherwise(pmod(xxhash64("doc_id"), "width"))
    return (
        skew_join(members, grid_shapes.dropna(), grid_keys, spread_by="doc_id")
        .withColumn("along", replica_idx)
        .withColumns({"cell": xxhash64(*grid_keys, row, column), "indexed": ~is_query})
        .select("cell", "doc_id", "label", "asks", "indexed")
    )


def _search_cells(
    sets: DataFrame,
    cells: DataFrame,
    find_edges: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``find_edges`` to each cell's sets, sorted by size, returning rows with ``schema``."""
    names = StructType.fromDDL(schema).names

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in align_batches_by_key(batches, "cell")
            for start, stop in pairwise(run_offsets(batch["cell"].to_numpy()))
            for row in find_edges(batch[start:stop])
        )
        while chunk := list(islice(rows, _EDGES_PER_BATCH)):
            yield pa.record_batch(list(map(np.array, zip(*chunk))), names)

    return (
        cells.join(sets.select("doc_id", "n_shingles", "shared"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "n_shingles", "doc_id")
        .mapInArrow(search_partition, schema)
    )


def _find_spanning_edges(cell: pa.RecordBatch, least: Fraction) -> Iterable[tuple]:
    """Return an edge from each label merged in this cell to its component's minimum label."""
    old_labels = cell["label"].to_numpy()
    searcher = _CellSearcher(cell, least)
    labels = old_labels.copy()
    indexed = searcher.indexed
    for query_idx in np.flatnonzero(cell["asks"]):
        candidate_mask = labels[indexed] != labels[query_idx]
        while edge := next(searcher.links(query_idx, candidate_mask), None):
            match_idx, _ = edge
            min_label, max_label = sorted(labels[[query_idx, match_idx]])
            labels[labels == max_label] = min_label
            candidate_mask = (labels[indexed] != min_label) & (indexed > match_idx)
    return set(zip(old_labels[old_labels != labels], labels[old_labels != labels]))


def _find_all_edges(cell: pa.RecordBatch, least: Fraction) -> Iterator[tuple]:
    ids = cell["doc_id"].to_pylist()
    searcher = _CellSearcher(cell, least)
    for query_idx in np.flatnonzero(cell["asks"]):
        for match_idx, jaccard in searcher.links(query_idx):
            yield max(ids[query_idx], ids[match_idx]), min(
                ids[query_idx], ids[match_idx]
            ), jaccard


class _CellSearcher:
    """Runs a cell's sets as T-occurrence queries against an inverted index of its indexed sets."""

    def __init__(self, cell: pa.RecordBatch, least: Fraction):
        self.indexed = np.flatnonzero(cell["indexed"])
        self._index = InvertedIndex(*elements(cell["shared"].take(self.indexed)))
        self._sizes = cell["n_shingles"].to_numpy()
        self._shingles, self._bounds = elements(cell["shared"])
        self._n_shared = np.diff(self._bounds)[self.indexed]
        self._part, self._whole = (least / (1 + least)).as_integer_ratio()

    def links(
        self, query_idx: int, mask: np.ndarray | bool = True
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(row, jaccard)`` for matching indexed rows in ``mask`` before ``query_idx``."""
        query = self._shingles[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        size_sums = self._sizes[self.indexed] + self._sizes[query_idx]
        min_overlaps = -(-self._part * size_sums // self._whole)
        is_eligible = (self.indexed < query_idx) & (
            np.minimum(self._n_shared, len(query)) >= min_overlaps
        )
        if (eligible_ids := np.flatnonzero(is_eligible & mask)).size:
            for set_id, overlap in self._index.reaching(
                query, eligible_ids, min_overlaps
            ):
                yield self.indexed[set_id], overlap / (size_sums[set_id] - overlap)
