"""Build each document's set of word shingles, ordered by document frequency across the corpus.

Shingles are stored as 64-bit hashes. For counting, the high 32 bits select the block and only the
low 32 bits are shuffled. A collision can only overestimate a shingle's frequency, so it cannot
cause a similar pair to be missed.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebook.llm.batches import sizes_to_offsets, split_batches, run_offsets
from stridebook.llm.distributing import HashBlocks, unpack_messages, pack_messages
from stridebook.llm.words import LOWER_CASE, hash_each, mix_bits, split_words

_COUNTS_SCHEMA = "block int, sender int, tag array<int>, holders array<smallint>"
_FREQUENCIES_SCHEMA = "block int, sender int, commonness array<tinyint>"
_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, shared array<bigint>"


def build_ranked_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the set ``digest`` and the ``shared`` shingles per row.

    Shared shingles are those that also occur in another row, sorted rarest first. ``digest`` and
    ``shared`` are null if a set shares too few shingles to reach ``threshold`` with any other set.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    blocks = HashBlocks(texts, ["doc_id", "text"], block_bytes)
    n_blocks = blocks.count

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = _shingle_sets(block, shingle_size)
        keys, doc_counts = np.unique(
            _routing_keys(shingles, n_blocks), return_counts=True
        )
        doc_counts = np.minimum(doc_counts, np.iinfo(np.int16).max).astype(np.int16)
        return pack_messages(
            block, keys >> 32, tag=keys.astype(np.int32), holders=doc_counts
        )

    def rank_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingles, offsets = _shingle_sets(block, shingle_size)
        # Frequencies arrive in the order the partial counts were sent: sorted by routing key.
        _, key_idx = np.unique(_routing_keys(shingles, n_blocks), return_inverse=True)
        log_freqs = unpack_messages(frequencies)["commonness"][key_idx]
        summaries = [
            _summarise_set(shingles[a:b], log_freqs[a:b], threshold)
            for a, b in pairwise(offsets)
        ]
        digests, shared = zip(*summaries)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    partial_counts = blocks.rows.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    frequencies = blocks.deliver(partial_counts).applyInArrow(
        _count_doc_frequencies, _FREQUENCIES_SCHEMA
    )
    return blocks.rows.cogroup(blocks.deliver(frequencies)).applyInArrow(
        rank_shingles, _SETS_SCHEMA
    )


def _count_doc_frequencies(received: pa.Table) -> pa.Table:
    """Sum the partial counts and reply to each sender with ``ceil(log2(document frequency))``.

    The value is 0 only for shingles that occur in a single document.
    """
    partial_counts = unpack_messages(received)
    _, shingle_idx = np.unique(partial_counts["tag"], return_inverse=True)
    log_freqs = np.ceil(
        np.log2(np.bincount(shingle_idx, partial_counts["holders"]))
    ).astype(np.int8)
    return pack_messages(
        received, partial_counts["sender"], commonness=log_freqs[shingle_idx]
    )


def _summarise_set(
    shingles: np.ndarray, log_freqs: np.ndarray, threshold: Fraction
) -> tuple:
    n_shared = np.count_nonzero(log_freqs)
    if (
        not n_shared
        or n_shared * threshold.denominator < len(shingles) * threshold.numerator
    ):
        return None, None
    rarest_first = shingles[np.argsort(log_freqs, kind="stable")]
    return xxhash.xxh3_128_digest(shingles), rarest_first[-n_shared:]


def _routing_keys(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return keys with the target block in the high 32 bits and the shingle's low 32 bits below."""
    return ((shingles >> 32) % n_blocks << 32) | (shingles & 0xFFFFFFFF)


def _shingle_sets(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    sets = []
    for chunk in split_batches(block.select(["text"]).to_batches()):
        words = split_words(chunk["text"], LOWER_CASE)
        word_hashes = hash_each(words.vocabulary.to_numpy(zero_copy_only=False))[
            words.codes
        ]
        # Padding separates texts and completes the single shingle of a text with too few words.
        padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_size), 0)
        shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for shift in range(shingle_size):
            shingle_hashes = mix_bits(
                shingle_hashes + padded[shift : shift + len(shingle_hashes)]
            )
        for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            count = max(stop - start - shingle_size + 1, stop > start)
            shingles = np.sort(
                shingle_hashes[start + row * shingle_size :][:count].view(np.int64)
            )
            sets.append(shingles[run_offsets(shingles)[:-1]])
    return np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
