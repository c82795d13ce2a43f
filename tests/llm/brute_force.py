"""Brute-force reference implementations of the corpus operators."""

import os
import re
import string
import struct
import zlib
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text, name="word_bpe_49k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def benchmark_hits(text, items, window=13):
    """Return the word count, the matched word positions and the matching benchmark item ids."""
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(doc_words) - size + 1 if size else 0):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def repeats_removed(rows, size):
    """Remove substrings of at least ``size`` bytes that occur in a document with a lower id.

    For each (doc_id, text), returns (doc_id, byte count, removed byte count, removed span count,
    remaining bytes).
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for i in range(len(data) - size + 1):
            first_doc_by_ngram.setdefault(data[i : i + size], doc_id)
    results = []
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if doc_id is not None and first_doc_by_ngram[data[i : i + size]] < doc_id:
                removed_mask[i : i + size] = b"\x01" * size
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                len(re.findall(b"\x01+", removed_mask)),
                remaining,
            )
        )
    return results


def shingles(text, size):
    doc_words = words(text, r"[^\x20\x09-\x0D]+")
    return frozenset(
        tuple(doc_words[i : i + size])
        for i in range(max(len(doc_words) - size + 1, bool(doc_words)))
    )


def links(shingle_sets, threshold):
    """Yield (larger id, smaller id, Jaccard similarity) for (doc_id, set) pairs meeting the threshold."""
    min_similarity = Fraction(str(threshold))
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        min_size, max_size = sorted([len(left_set), len(right_set)])
        if (
            min_size
            and min_size >= 0.99 * threshold * max_size
            and None not in (left_id, right_id)
        ):
            overlap = len(left_set & right_set)
            if overlap >= min_similarity * (min_size + max_size - overlap):
                yield max(left_id, right_id), min(left_id, right_id), overlap / (
                    min_size + max_size - overlap
                )


def similarity_components(rows, size, threshold):
    """Return (doc_id, shingle count, lowest id in its connected component) for each (doc_id, text)."""
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in links(shingle_sets, threshold):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        labels = {
            doc: min_label if label == max_label else label
            for doc, label in labels.items()
        }
    return [
        (doc_id, len(doc_shingles), labels[doc_id])
        for doc_id, doc_shingles in shingle_sets
    ]
