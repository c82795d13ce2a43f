"""Vectorized word splitting, and hashing utilities for words and bytes."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stridebook.llm.batches import sizes_to_offsets, flatten_texts

_BLANK = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map every separator to a space. ``lower`` only affects A-Z.
PRESERVE_CASE = _make_translation_table(_WHITE_SPACE)
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_NO_PUNCTUATION = _make_translation_table(_ASCII_NOT_ALPHANUMERIC).lower()


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, concatenated in text order."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray  # text i contains words bounds[i] to bounds[i + 1] - 1
    extents: (
        np.ndarray
    )  # each word's [start, end) byte offsets in the concatenated texts
    origins: np.ndarray  # each text's start byte offset in the concatenated texts


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts on bytes that ``translation_table`` maps to a space. Null texts have no words."""
    data, text_offsets = flatten_texts(texts)
    normalized = (
        np.insert(data, text_offsets[1:], _BLANK).tobytes().translate(translation_table)
    )
    text_starts = text_offsets + np.arange(len(text_offsets))
    in_word = np.frombuffer(normalized, np.uint8) != _BLANK
    extents = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    buffers = [
        sizes_to_offsets(extents[:, 1] - extents[:, 0]),
        normalized.translate(None, b" "),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(extents), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    offsets = np.searchsorted(extents[:, 0], text_starts)
    return Words(
        words.dictionary, words.indices.to_numpy(), offsets, extents, text_starts
    )


def hash_each(values: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def pack_byte_windows(data: np.ndarray, size: int = 8) -> np.ndarray:
    """Pack the ``size`` bytes (at most 8) at each offset into the high bits of a uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(
        64 - 8 * size
    )


def word_prefixes(words: pa.Array, size: int) -> np.ndarray:
    """Return the first ``size`` bytes of each word as an integer, or 0 for shorter words."""
    data, offsets = flatten_texts(words)
    return pack_byte_windows(data, size)[offsets[:-1]] * (np.diff(offsets) >= size)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
