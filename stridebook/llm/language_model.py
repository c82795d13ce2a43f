"""Language identification with a naive Bayes model over hashed byte trigrams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stridebook.llm.batches import split_batches, elements, flatten_texts, segment_ids
from stridebook.llm.words import LOWER_CASE_NO_PUNCTUATION, pack_byte_windows, mix_bits

UNDETERMINED = "und"

_FEATURE_BITS = 16
_SMOOTHING = 0.1
_LETTERS = LOWER_CASE_NO_PUNCTUATION.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
# Trigrams are not independent: they overlap, and texts are repetitive. Beyond this count,
# temperature scaling makes the evidence grow only with the square root of the trigram count.
_INDEPENDENT_TRIGRAMS = 20
_CHUNK_BYTES = 1 << 20


class LanguageModel(NamedTuple):
    """Sorted language codes and a matrix of trigram log probabilities, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled log likelihoods per text and language.

        Scores are shifted so that each text's most likely language scores 0.
        """
        trigrams, offsets = _hash_trigrams(texts)
        text_ids = segment_ids(offsets)
        scores = np.stack(
            [
                np.bincount(text_ids, row[trigrams], len(texts))
                for row in self.log_probabilities
            ]
        )
        temperature = 3 * np.sqrt(1 + np.diff(offsets) / _INDEPENDENT_TRIGRAMS)
        return ((scores - scores.max(axis=0)) / temperature).T


def train_language_model(
    docs: DataFrame, *, docs_per_language: int = 20_000
) -> LanguageModel:
    """Train on full texts, sampling up to roughly ``docs_per_language`` documents per ``lang``.

    Rows with no language or no letters are ignored. If none remain, the model contains only the
    language ``und``.
    """
    doc_counts = docs.groupBy("lang").count().dropna().collect()
    lang_doc_count = create_map(
        *(lit(value) for row in doc_counts or [("", 1)] for value in row)
    )[col("lang")]
    is_sampled = pmod(xxhash64("text"), lang_doc_count) < docs_per_language
    sampled_docs = docs.select("lang", "text").dropna().filter(is_sampled)
    counts = (
        sampled_docs.mapInArrow(
            _count_trigrams, "lang string, trigram bigint, n bigint"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(collect_list(struct("trigram", "n")).alias("seen"))
        .select("lang", "seen.trigram", "seen.n")
        .toArrow()
        .sort_by("lang")
    )
    languages = counts["lang"].to_pylist() or [UNDETERMINED]
    smoothed = np.full((len(languages), 1 << _FEATURE_BITS), _SMOOTHING)
    trigrams, offsets = elements(counts["trigram"])
    smoothed[segment_ids(offsets), trigrams] += elements(counts["n"])[0]
    return LanguageModel(
        languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for chunk in split_batches(batches, _CHUNK_BYTES):
        for lang in chunk["lang"].unique().to_pylist():
            trigrams, _ = _hash_trigrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            totals[lang] = totals.get(lang, 0) + np.bincount(
                trigrams, minlength=1 << _FEATURE_BITS
            )
    for lang, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(observed)),
                "trigram": observed,
                "n": counts[observed],
            }
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the per-text offsets."""
    data, offsets = flatten_texts(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets, ord(" ")).tobytes().translate(_LETTERS), np.uint8
    )
    starts = np.flatnonzero(normalized[1:] != ord(" "))
    hashes = mix_bits(
        pack_byte_windows(normalized, 3)[starts] >> np.uint64(40)
    ) >> np.uint64(64 - _FEATURE_BITS)
    return hashes.view(np.int64), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )
