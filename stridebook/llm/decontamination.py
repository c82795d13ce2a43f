"""Detect and remove benchmark contamination in training documents.

The normalised words of the benchmark items are indexed in a generalised suffix automaton, and
documents are scanned against it without a shuffle. A benchmark too large for one automaton is split
into shards, and the documents are scanned once per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from stridebook.llm.distributing import (
    CachedBroadcast,
    with_batch_columns,
    store,
    total_text_bytes,
)
from stridebook.llm.suffix_automaton import SuffixAutomaton
from stridebook.llm.words import LOWER_CASE_NO_PUNCTUATION, Words, split_words
from stridebook.operators.frames import union_by_name

_SPANS_TYPE = (
    "array<struct<start: bigint, stop: bigint, longest: bigint, items: array<string>>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "stop": pa.int64(), "longest": pa.int64()}
        | {"items": pa.list_(pa.string())}
    )
)
_RESULT_SCHEMA = f"text string, n_words bigint, n_hit bigint, contaminated boolean, spans {_SPANS_TYPE}"


class _Span(NamedTuple):
    """A matched word range ``[start, stop)``, its longest single-item match and the item IDs."""

    start: int
    stop: int
    longest: int
    items: Iterable[str]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    coverage: float = 0.05,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove benchmark passages from each ``text`` and report the matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the entire item if it is shorter. A word matches
    if it falls within any occurrence of a window. A document is ``contaminated`` if the fraction of
    matched words is at least ``coverage``. All matched spans are removed from contaminated
    documents; in other documents, only spans of at least ``window`` words are removed.

    Every row is returned with ``n_words``, ``n_hit``, ``contaminated``, the matched ``spans`` and
    the sorted ``items``. These overwrite columns of the same name; other columns are preserved.
    Null and empty texts have no words and are left unchanged. Duplicate documents are evaluated
    independently, and benchmark items are deduplicated. Items with a null ``item_id`` still match
    but are not listed. An empty benchmark matches nothing. Items are broadcast in shards of about
    ``shard_bytes``.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_shards = math.ceil(total_text_bytes(items) / shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    *prior_shards, last_shard = (
        items.filter(col("text").isNotNull() & (shard_id == n)) for n in range(n_shards)
    )
    threshold = Fraction(coverage).limit_denominator(10**6)

    docs = docs.withColumn("spans", lit(None).cast(_SPANS_TYPE))
    if prior_shards:
        docs = docs.withColumn("_row", sha2(concat_ws(":", "doc_id", "text"), 256))
        projected = docs.select("_row", "text", "spans")
        matches = union_by_name(
            store(
                _scan_shard(projected, shard, window, threshold)
                .filter("n_hit > 0")
                .select("_row", "spans")
            )
            for shard in prior_shards
        )
        matches = matches.groupBy("_row").agg(
            flatten(collect_set("spans")).alias("spans")
        )
        docs = docs.drop("spans").join(matches, "_row", "left").drop("_row")
    scanned = _scan_shard(docs, last_shard, window, threshold)
    return scanned.withColumn(
        "items", sort_array(array_distinct(flatten("spans.items")))
    )


def _scan_shard(
    docs: DataFrame, items: DataFrame, window: int, threshold: Fraction
) -> DataFrame:
    """Merge one shard's matches into the existing ``spans``, then flag and clean the documents."""
    index = CachedBroadcast(docs.sparkSession, _BenchmarkIndex(items.toArrow(), window))

    def decontaminate_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], LOWER_CASE_NO_PUNCTUATION)
        hits = index.get().hits(words)
        for row in np.flatnonzero(batch["spans"].is_valid()):
            hits[row] += [_Span(**span) for span in batch["spans"][row].as_py()]
        spans = [_merge_hits(hits.get(row, [])) for row in range(len(batch))]
        n_words = np.diff(words.bounds)
        n_hit = np.array(
            [sum(s.stop - s.start for s in doc_spans) for doc_spans in spans], np.int64
        )
        contaminated = (n_hit > 0) & (
            n_hit * threshold.denominator >= n_words * threshold.numerator
        )

        cleaned = []
        for row in np.flatnonzero(n_hit):
            to_remove = [
                s for s in spans[row] if contaminated[row] or s.stop - s.start >= window
            ]
            extents = (
                words.extents[words.bounds[row] : words.bounds[row + 1]]
                - words.origins[row]
            )
            cleaned.append(
                _cut(batch["text"][row].as_buffer().to_pybytes(), extents, to_remove)
            )
        cleaned = pa.array(cleaned, batch["text"].type)
        text = pc.replace_with_mask(batch["text"], pa.array(n_hit > 0), cleaned)
        return [text, n_words, n_hit, contaminated, pa.array(spans, _ARROW_SPANS_TYPE)]

    return with_batch_columns(docs, decontaminate_batch, _RESULT_SCHEMA)


def _merge_hits(hits: list[_Span]) -> list[_Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[_Span] = []
    for hit in sorted(hits, key=lambda hit: hit.start):
        can_merge = merged and hit.start <= merged[-1].stop
        start, stop, longest, items = (
            merged.pop() if can_merge else hit._replace(items=set())
        )
        items.update(hit.items)
        merged.append(
            _Span(start, max(stop, hit.stop), max(longest, hit.longest), items)
        )
    return [span._replace(items=sorted(span.items)) for span in merged]


def _cut(text: bytes, extents: np.ndarray, spans: list[_Span]) -> str:
    keep_starts = [0, *(extents[span.stop - 1, 1] for span in spans)]
    keep_stops = [*(extents[span.start, 0] for span in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(keep_starts, keep_stops)).decode(
        errors="replace"
    )


class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with states annotated by the windows they match."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), LOWER_CASE_NO_PUNCTUATION)
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min([window, *filter(None, map(len, sequences))])

        # State -> window size -> IDs of the items containing that window.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = min(window, len(sequence))
            for state in automaton.window_states(sequence, size):
                item_ids = self._windows.setdefault(state, {}).setdefault(size, set())
                item_ids.update({item_id} - {None})

        # State -> nearest state with a window along its suffix links (including itself), or 0.
        self._marked = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.depth.__getitem__
        ):
            has_window = state in self._windows
            self._marked[state] = (
                state if has_window else self._marked[automaton.link[state]]
            )

    def hits(self, words: Words) -> dict[int, list[_Span]]:
        """Return all window matches, keyed by row index."""
        vocab_ids = pc.index_in(words.vocabulary, value_set=self._vocabulary).fill_null(
            -1
        )
        # -1 ends any match. It marks out-of-vocabulary words and is appended to each text.
        symbols = np.insert(vocab_ids.to_numpy()[words.codes], words.bounds[1:], -1)
        offsets = words.bounds + np.arange(len(words.bounds))
        runs = np.flatnonzero(np.diff(symbols >= 0, prepend=False)).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self._shortest]
        rows = np.searchsorted(offsets, runs[:, 0], "right") - 1
        hits = defaultdict(list)
        for row, (start, stop) in zip(rows.tolist(), runs.tolist()):
            hits[row] += self._occurrences(
                symbols[start:stop].tolist(), start - int(offsets[row])
            )
        return hits

    def _occurrences(self, symbols: list[int], start: int) -> Iterator[_Span]:
        marked, link = self._marked, self._automaton.link
        for stop, (state, length) in enumerate(
            self._automaton.follow(symbols), start + 1
        ):
            state = marked[state]
            while state:
                for size, items in self._windows[state].items():
                    if size <= length:
                        yield _Span(stop - size, stop, length, items)
                state = marked[link[state]]
