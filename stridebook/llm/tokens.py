"""Encode texts as token ids with a pretrained tokenizer."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stridebook.llm.batches import sizes_to_offsets, elements, to_list_array
from stridebook.llm.words import PRESERVE_CASE, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Larger chunks contain more repeated words and need fewer scans of the word cache.
ENCODER_CHUNK_BYTES = 6 << 20

_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One two,\tthree\n\n4 5  it's\r\n's été ! ?\v\f. "


class Encoder:
    """Batch encoder that matches the tokenizer's output and appends ``end_id`` to each text.

    Most words in a corpus recur, so if the tokenizer ignores whitespace, each distinct word is
    encoded once and cached, up to a fixed memory limit. Otherwise, texts are encoded whole.
    If ``tokenizer_file`` is omitted, the default tokenizer in ``$TOKENIZER_DIR`` is used.
    """

    def __init__(self, tokenizer_file: str | None = None, end_id: int = END_ID):
        path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._ignores_spacing = per_word_ids == self._ids(_SPACING_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null is treated as empty."""
        ids, offsets = (
            self._by_word(texts) if self._ignores_spacing else self._by_text(texts)
        )
        # The cache is copied as it grows, and Arrow would otherwise retain the old copies' memory.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids(text), np.int32) for text in _decode_texts(texts)]
        return elements(pa.array(encoded, self._known_ids.type))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, codes, text_offsets = split_words(texts, PRESERVE_CASE)[:3]
        cache_indices = self._remember(vocabulary)
        ids, word_offsets = elements(self._known_ids.take(cache_indices).take(codes))
        return ids, word_offsets[text_offsets]

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        vocab_indices = (
            pc.index_in(self._known_words, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, misses]),
            pa.concat_arrays([self._known_ids, *map(self._each_word, batches)]),
        )
        return cache_indices

    def _each_word(self, words: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.int32), sizes_to_offsets(token_counts)
        )


def _decode_texts(texts: pa.Array) -> list[str]:
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each segment of ``ids``, encoded as little-endian uint32 values."""
    packed = ids.astype("<i4", copy=False)
    return np.fromiter(
        (zlib.crc32(packed[a:b]) for a, b in pairwise(offsets.tolist())), np.int64
    )
