"""Co-locate duplicate byte strings in a corpus without shuffling one row per byte position.

A window's *anchor* is the hash of one of its n-grams, selected by content alone, so identical
windows have identical anchors. An anchor's *home* is the earliest passage containing it. A window
can be a duplicate only if another passage shares its anchor, and adjacent duplicate windows usually
have the same home. Duplicate text is therefore shuffled to its home as a single span, and text with
no repeated n-gram is not shuffled at all.

The n-gram should cover most of the window. Short phrases recur more often in larger corpora, and
each one selected as an anchor causes a span to be shuffled unnecessarily.

Each block deduplicates its anchors before exchanging them, which prevents hot keys.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stridebook.llm.batches import (
    split_batches,
    flatten_texts,
    segment_ids,
    run_offsets,
)
from stridebook.llm.distributing import HashBlocks, unpack_messages, pack_messages
from stridebook.llm.words import pack_byte_windows, mix_bits

_HOMES_SCHEMA = "block int, sender int, anchor array<bigint>, home_id array<bigint>, home_start array<int>"
_CANDIDATES_SCHEMA = f"{_HOMES_SCHEMA}, shared array<boolean>"
_SPANS_SCHEMA = (
    "doc_id bigint, version bigint, start int, text binary,"
    " home_id bigint, home_start int, at_home boolean"
)
# Hashing makes many passes over its input, so use chunks that fit in the CPU cache.
_HASH_CHUNK_BYTES = 64 << 10


class Anchoring(NamedTuple):
    """Anchor selection parameters: window size and n-gram size in bytes, and the hash seed."""

    window: int
    gram: int
    seed: int

    @classmethod
    def sparse(cls, window: int) -> "Anchoring":
        """Use n-grams of 3/4 the window size, so about ten 50-byte windows share an anchor."""
        return cls(window, gram=max(1, window * 3 // 4), seed=0)


def find_shared_spans(
    passages: DataFrame, anchoring: Anchoring, block_bytes: int
) -> DataFrame:
    """Find maximal runs of windows with the same home and anchors shared with another passage.

    Each passage has a ``text`` at least one window long, taken from byte offset ``start`` of the
    document identified by ``doc_id`` and ``version``. Output spans have the same columns plus
    ``home_id``, ``home_start`` and ``at_home``, which is true if the span is part of its home.
    """
    blocks = HashBlocks(passages, ["doc_id", "version", "start"], block_bytes)
    n_blocks = blocks.count
    candidates = blocks.rows.applyInArrow(
        lambda block: _emit_anchor_candidates(block, anchoring, n_blocks),
        _CANDIDATES_SCHEMA,
    )
    homes = blocks.deliver(candidates).applyInArrow(_select_anchor_homes, _HOMES_SCHEMA)
    cogrouped = blocks.rows.cogroup(blocks.deliver(homes))
    return cogrouped.applyInArrow(
        lambda block, messages: _cut(block, messages, anchoring), _SPANS_SCHEMA
    )


def _emit_anchor_candidates(
    block: pa.Table, anchoring: Anchoring, n_blocks: int
) -> pa.Table:
    """Emit each distinct anchor with its earliest passage in the block, partitioned by anchor."""
    block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    anchor, row, _, _ = _anchor_runs(block, anchoring)
    order = np.argsort(anchor)
    anchor, row = anchor[order], row[order]
    run_starts = run_offsets(anchor)[:-1]
    earliest = np.minimum.reduceat(row, run_starts)
    latest = np.maximum.reduceat(row, run_starts)
    anchor = anchor[run_starts]
    # Sort by passage within each target block so that the IDs compress well.
    order = np.argsort(anchor % n_blocks * len(block) + earliest)
    anchor, home = anchor[order], earliest[order]
    return pack_messages(
        block,
        anchor % n_blocks,
        anchor=anchor,
        home_id=block["doc_id"].to_numpy()[home],
        home_start=block["start"].to_numpy()[home],
        shared=home != latest[order],
    )


def _select_anchor_homes(received: pa.Table) -> pa.Table:
    """Select the earliest candidate as each shared anchor's home and return it to every sender."""
    candidates = unpack_messages(received)
    order = np.argsort(candidates["anchor"])
    sizes = np.diff(run_offsets(candidates["anchor"][order]))
    shared = order[np.repeat(sizes > 1, sizes) | candidates["shared"][order]]
    shared = shared[
        np.lexsort([candidates[n][shared] for n in ("home_start", "home_id", "anchor")])
    ]
    offsets = run_offsets(candidates["anchor"][shared])
    home = np.repeat(shared[offsets[:-1]], np.diff(offsets))
    order = np.argsort(candidates["sender"][shared] * np.int64(len(order)) + home)
    fields = {
        name: candidates[name][home[order]]
        for name in ("anchor", "home_id", "home_start")
    }
    return pack_messages(received, candidates["sender"][shared[order]], **fields)


def _cut(block: pa.Table, messages: pa.Table, anchoring: Anchoring) -> pa.Table:
    """Split a block's passages into spans of consecutive windows with the same home."""
    homes = unpack_messages(messages)
    anchor, *runs = _anchor_runs(block, anchoring)
    home = (
        pc.index_in(anchor, value_set=pa.array(homes["anchor"]))
        .fill_null(-1)
        .to_numpy()
    )
    row, start, stop, home = (values[home >= 0] for values in (*runs, home))
    home_id, home_start = homes["home_id"][home], homes["home_start"][home]

    breaks = np.ones(len(row) + 1, bool)
    breaks[1:-1] = start[1:] != stop[:-1]
    for values in (row, home_id, home_start):
        breaks[1:-1] |= values[1:] != values[:-1]
    row, start, home_id, home_start = (
        v[breaks[:-1]] for v in (row, start, home_id, home_start)
    )
    stop = stop[breaks[1:]] + anchoring.window - 1

    texts = block["text"].to_numpy()
    doc_id = block["doc_id"].to_numpy()[row]
    passage_start = block["start"].to_numpy()[row]
    return pa.table(
        {
            "doc_id": doc_id,
            "version": block["version"].to_numpy()[row],
            "start": (passage_start + start).astype(np.int32),
            "text": pa.array(
                [texts[r][a:b] for r, a, b in zip(row, start, stop)], pa.binary()
            ),
            "home_id": home_id,
            "home_start": home_start,
            "at_home": (doc_id == home_id) & (passage_start == home_start),
        }
    )


def _anchor_runs(block: pa.Table, anchoring: Anchoring) -> list[np.ndarray]:
    """Return anchor, row, start and stop arrays for runs of windows with the same anchor."""
    chunk_runs, row_offset = [], 0
    for chunk in split_batches(block.select(["text"]).to_batches(), _HASH_CHUNK_BYTES):
        data, offsets = flatten_texts(chunk["text"])
        gram_starts = _select_anchor_grams(data, anchoring)
        window_stops = offsets[1:] - anchoring.window + 1
        is_boundary = np.zeros(len(gram_starts) + 1, bool)
        is_boundary[1:-1] = gram_starts[1:] != gram_starts[:-1]
        is_boundary[offsets[:-1]] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        row = segment_ids(np.searchsorted(boundaries[:-1], offsets))
        in_bounds = boundaries[:-1] < window_stops[row]
        row, start, stop = (
            row[in_bounds],
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
        )
        anchor = _gram_hashes(data, gram_starts[start], anchoring)
        # In periodic text, adjacent runs select different copies of the same n-gram; merge them.
        breaks = np.ones(len(row) + 1, bool)
        breaks[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        anchor, row, start = (values[breaks[:-1]] for values in (anchor, row, start))
        positions = (
            row_offset + row,
            start - offsets[row],
            stop[breaks[1:]] - offsets[row],
        )
        chunk_runs.append((anchor, *(values.astype(np.int32) for values in positions)))
        row_offset += len(chunk)
    return [np.concatenate(parts) for parts in zip(*chunk_runs)]


def _select_anchor_grams(data: np.ndarray, anchoring: Anchoring) -> np.ndarray:
    """Return the start offset of the anchor n-gram for the window at each position.

    Uses mod-sampling (Groot Koerkamp and Pibiri, 2024): take the position of the window's short
    substring with the lowest hash, modulo the number of n-grams per window. Adjacent windows share
    an anchor for longer than they would with a standard minimizer.
    """
    window, gram, _ = anchoring
    positions = np.arange(len(data), dtype=np.uint32)
    width = min(8, gram)
    n_grams = window - gram + 1
    starts = positions[: len(data) - window + 1]
    if n_grams == 1:
        return starts
    min_keys = mix_bits(pack_byte_windows(data, width))
    min_keys <<= np.uint64(32)
    min_keys |= positions
    covered = 1
    n_candidates = (window - width + 1) // n_grams * n_grams
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    min_positions = min_keys[: len(starts)].astype(np.uint32)
    return min_positions - (min_positions - starts) // n_grams * n_grams


def _gram_hashes(
    data: np.ndarray, starts: np.ndarray, anchoring: Anchoring
) -> np.ndarray:
    """Hash the n-grams at the given start offsets."""
    _, gram, seed = anchoring
    width = min(8, gram)
    starts = starts.astype(np.intp)
    packed = pack_byte_windows(data, width)
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in (*range(0, gram - width, width), gram - width):
        hashes = mix_bits(mix_bits(hashes + packed[offset:].take(starts)))
    return hashes.view(np.int64)
