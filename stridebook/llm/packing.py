"""Pack documents into training sequences using exact fits, then best-fit decreasing.

Pieces are hash-partitioned into groups of bounded size, so each group reflects the length
distribution of the corpus and leaves about one sequence partially filled. Only lengths are shuffled
to the groups; token ids are shuffled once, when the sequences are assembled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stridebook.llm.batches import (
    sizes_to_offsets,
    split_batches,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from stridebook.llm.distributing import CachedBroadcast, arrow_batch_limit, store
from stridebook.llm.tokens import ENCODER_CHUNK_BYTES, Encoder, checksums

CAPACITY = 4096

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
_KEY = "_packed_row"


def encode_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full ``text``, splitting oversized documents every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` within the
    document, ``length``, ``ids`` and their checksum ``ids_crc32``. Null or empty text yields one
    piece containing the end token. Duplicate rows and rows with null ids are processed like any
    other row. Other columns are ignored.
    """
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, ENCODER_CHUNK_BYTES):
            ids, doc_offsets = broadcast_encoder.get().encode(chunk["text"])
            counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = segment_ids(sizes_to_offsets(counts))
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids_crc32": checksums(ids, piece_offsets),
                    "ids": to_list_array(ids, piece_offsets),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, *, group_size: int = 50_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, packing pieces contiguously from 0.

    Raises an error unless every ``length`` is between 1 and ``capacity``. Duplicate rows are packed
    independently. Existing ``sequence_id`` and ``offset`` columns are replaced; others are kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with arrow_batch_limit(pieces.sparkSession, ENCODER_CHUNK_BYTES):
        keyed_pieces = store(pieces.withColumn(_KEY, monotonically_increasing_id()))
    n_groups = max(1, math.ceil(keyed_pieces.count() / group_size))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), (_KEY, "ascending")])
        sequences = fill_sequences(rows["length"].to_numpy(), capacity)
        lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
        seq_offsets = sizes_to_offsets([len(sequence) for sequence in sequences])
        seq_ids = segment_ids(seq_offsets)
        token_offsets = sizes_to_offsets(lengths)
        by_length = np.argsort(lengths, kind="stable")
        return pa.table(
            {
                _KEY: rows[_KEY],
                "sequence_id": (seq_ids * n_groups + rows["group"][0].as_py())[
                    by_length
                ],
                "offset": (token_offsets[:-1] - token_offsets[seq_offsets[seq_ids]])[
                    by_length
                ],
            }
        )

    assignments = (
        keyed_pieces.select(
            _KEY, "length", pmod(xxhash64(_KEY), lit(n_groups)).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{_KEY} bigint, sequence_id bigint, offset bigint")
    )
    return keyed_pieces.join(assignments, _KEY).drop(_KEY)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Return the piece lengths in each sequence: exact fits first, then best-fit decreasing."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    inventory = _LengthInventory(lengths, capacity)
    full_sequences = []
    residuals = []
    while inventory.longest():
        sequence = inventory.take((inventory.longest(),))
        complement = ()
        while gap := capacity - sum(sequence):
            # If a large gap has no exact fit of up to three pieces, add the longest and retry.
            if (
                complement := inventory.complement(gap)
            ) or not 0 < 2 * inventory.longest() < gap:
                break
            sequence += inventory.take((inventory.longest(),))
        if complement or not gap:
            full_sequences.append([*sequence, *inventory.take(complement)])
        else:
            residuals += sequence
    return full_sequences + _best_fit_decreasing(residuals, capacity)


def _best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces longest first, each into the sequence with the smallest gap that fits it."""
    sequences: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(gaps, (length, 0))
        if best_fit == len(gaps):
            gaps.append((capacity, len(sequences)))
            sequences.append([])
        gap, seq_id = gaps.pop(best_fit)
        sequences[seq_id].append(length)
        insort(gaps, (gap - length, seq_id))
    return sequences


class _LengthInventory:
    """Counts of the remaining pieces by length, with a cache of subset-sum lookups.

    The cache maps (number of pieces, sum) to one combination of lengths. Entries are computed
    lazily and recomputed when their pieces run out. The inventory only shrinks, so a failed lookup
    never needs to be retried.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self._longest = capacity
        self._index: dict[tuple[int, int], tuple[int, ...]] = {}

    def longest(self) -> int:
        """Return the length of the longest remaining piece, or 0 if none remain."""
        while self._longest and not self._counts[self._longest]:
            self._longest -= 1
        return self._longest

    def take(self, lengths: tuple[int, ...]) -> tuple[int, ...]:
        """Remove one piece of each given length and return the lengths."""
        for length in lengths:
            self._counts[length] -= 1
        return lengths

    def complement(self, gap: int) -> tuple[int, ...]:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or ``()``."""
        return self._look_up(1, gap) or self._look_up(2, gap) or self._look_up(3, gap)

    def _look_up(self, size: int, total: int) -> tuple[int, ...]:
        entry = self._index.get((size, total))
        if entry is None or not self._has(entry):
            entry = next(filter(self._has, self._combinations(size, total)), ())
            self._index[size, total] = entry
        return entry

    def _has(self, lengths: tuple[int, ...]) -> bool:
        return all(self._counts[length] >= lengths.count(length) for length in lengths)

    def _combinations(self, size: int, total: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``size`` lengths that sum to ``total``.

        The most balanced come first, which saves short pieces for small gaps.
        """
        if size == 1:
            yield (total,)
            return
        min_length = -(-total // size)
        candidates = min_length + np.flatnonzero(
            self._counts[min_length : total - size + 2]
        )
        if size == 2:
            candidates = candidates[self._counts[total - candidates] > 0]
        for first in map(int, candidates):
            if self._look_up(size - 1, total - first):
                yield from (
                    (first, *rest)
                    for rest in self._combinations(size - 1, total - first)
                )
