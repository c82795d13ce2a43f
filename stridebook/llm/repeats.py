"""Exact substring deduplication: remove long byte strings that occur in an earlier document.

The corpus is too large for a single suffix array, so ``anchors`` first routes each candidate span
to its reference: the earliest passage that could contain it ("home" in column names). References
are loaded into run-length Burrows-Wheeler indexes, candidates are streamed against them, and long
matches are marked. Hashes are used only for routing; removed text is always matched byte for byte.

A window missing from its reference may still be duplicated among the candidates. In that case all
its occurrences remain unmatched and are retried together, with the whole window as the anchor. A
third pass is needed only after a hash collision.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    encode,
    explode,
    get,
    ifnull,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stridebook.functions.values import clamp
from stridebook.llm.anchors import Anchoring, find_shared_spans
from stridebook.llm.batches import (
    sizes_to_offsets,
    flatten_texts,
    concat_ranges,
    run_offsets,
    align_batches_by_key,
)
from stridebook.llm.distributing import (
    BLOCK_BYTES,
    retrying_stalls,
    store,
    task_count,
    total_text_bytes,
)
from stridebook.llm.run_length_index import RunLengthIndex
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.sinks.tables import release

_MATCH_RESULTS_SCHEMA = (
    "doc_id bigint, version bigint, start int, stop int, text binary"
)
_HOME_KEY = ["home_id", "home_start"]
# Applied to bytes decoded as Latin-1. Matches a complete multibyte UTF-8 character (group 1) or an
# invalid byte.
_UTF8_CHAR_OR_INVALID_BYTE = (
    r"((?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])[\x80-\xBF])"
    r"|[\x80-\xFF]"
)


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Every row is returned
    with ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the remaining bytes as
    ``kept`` instead of ``text``. Existing columns with these names are replaced; others are kept.
    Null text counts as zero bytes and stays null. Rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null id are left intact and never cause removals
    from other rows. Each task processes about ``block_bytes`` at a time.
    """
    # The text hash distinguishes rows that share a doc_id.
    docs = docs.withColumn("_version", xxhash64("text"))
    with retrying_stalls(docs.sparkSession, block_bytes):
        repeated_spans = _merge_spans(
            _find_repeated_spans(docs, min_bytes, block_bytes)
        )
    docs_with_spans = docs.drop("n_bytes", "n_removed", "spans", "kept").join(
        repeated_spans, ["doc_id", "_version"], "left"
    )
    text = col("text").cast("binary")
    spans = col("_spans")
    output_cols = {
        "n_bytes": zeroifnull(octet_length("text")).cast("bigint"),
        "n_removed": zeroifnull("_removed").cast("bigint"),
        "spans": coalesce(spans, array()),
        "kept": when(spans.isNull(), text).otherwise(_remove_spans(text, spans)),
    }
    return docs_with_spans.withColumns(output_cols).drop(
        "text", "_version", "_spans", "_removed"
    )


def decode_kept_text(cleaned: DataFrame) -> DataFrame:
    """Decode ``kept`` back into ``text``, dropping bytes from truncated UTF-8 characters."""
    raw_text = col("kept").cast("string")
    valid_bytes = regexp_replace(
        decode("kept", "ISO-8859-1"), _UTF8_CHAR_OR_INVALID_BYTE, "$1"
    )
    repaired_text = encode(valid_bytes, "ISO-8859-1").cast("string")
    text = when(is_valid_utf8(raw_text), raw_text).otherwise(repaired_text)
    return cleaned.withColumn("text", text).drop("kept")


def _find_repeated_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return the byte ranges to remove. Ranges may overlap."""
    index_bytes = block_bytes // 8
    passages = _split_passages(docs, window, index_bytes // 4)
    anchoring, spans = Anchoring.sparse(window), []
    while True:
        shared_spans = store(find_shared_spans(passages, anchoring, block_bytes))
        match = partial(_match, window=window, index_bytes=index_bytes)
        results = store(
            _assign_cells(shared_spans, index_bytes).mapInArrow(
                match, _MATCH_RESULTS_SCHEMA
            )
        )
        release(shared_spans)
        spans.append(results.filter("text IS NULL").drop("text"))
        passages = results.filter("text IS NOT NULL").drop("stop")
        if passages.isEmpty():
            return union_by_name(spans)
        anchoring = Anchoring(window, gram=window, seed=anchoring.seed + 1)
        # Every window now has its own anchor, so less text fits in a block.
        block_bytes = 2 * index_bytes


def _split_passages(docs: DataFrame, window: int, stride: int) -> DataFrame:
    """Split documents into overlapping passages so that each window falls in exactly one."""
    eligible = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    ).select(
        col("doc_id").cast("bigint"),
        col("_version").alias("version"),
        col("text").cast("binary"),
    )
    starts = sequence(lit(0), length("text") - window, lit(stride))
    text = substring("text", col("start") + 1, lit(stride + window - 1))
    return eligible.withColumn("start", explode(starts)).withColumn("text", text)


def _assign_cells(shared_spans: DataFrame, cell_bytes: int) -> DataFrame:
    """Partition spans into a ``cell`` per reference, replicating skewed references across salts."""
    reference_bytes = F.sum(when(col("at_home"), length("text")))
    candidate_bytes = F.sum(length("text")) - reference_bytes
    # Keep cells small, but give a long reference enough candidates per cell to amortize reindexing.
    target_bytes = clamp(4 * reference_bytes, cell_bytes // 16, cell_bytes)
    n_cells = ceil(candidate_bytes / target_bytes)
    skewed_keys = (
        shared_spans.groupBy(*_HOME_KEY)
        .agg(n_cells.alias("shares"))
        .filter("shares > 1")
    )
    n_salts = coalesce("shares", lit(1))
    candidate_salt = array(pmod(xxhash64("doc_id", "start"), n_salts))
    salts = when(col("at_home"), sequence(lit(0), n_salts - 1)).otherwise(
        candidate_salt
    )
    return (
        skew_join(
            shared_spans, store(skewed_keys), _HOME_KEY, "left", spread_by="doc_id"
        )
        .withColumn("share", explode(salts))
        .withColumn("cell", xxhash64(*_HOME_KEY, "share"))
        .drop("home_start", "shares", "share")
        .repartition(
            task_count(shared_spans.sparkSession, total_text_bytes(shared_spans)),
            "cell",
        )
        .sortWithinPartitions("cell")
    )


def _match(
    batches: Iterator[pa.RecordBatch], window: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Match several cells per index. This is safe as a window can only match its own reference."""
    for batch in align_batches_by_key(batches, "cell"):
        cell_offsets = run_offsets(batch["cell"].to_numpy())
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            cell_offsets[:-1]
        ]
        for start, stop in pairwise(
            cell_offsets[run_offsets(byte_offsets // index_bytes)]
        ):
            yield _match_against_home(batch[start:stop], window)


def _match_against_home(shared_spans: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of candidate windows that match an earlier reference or are unmatched.

    Matched runs have a null ``text``; unmatched runs keep their ``text`` for the next pass.
    """
    is_reference = shared_spans["at_home"]
    index = RunLengthIndex(*flatten_texts(shared_spans["text"].filter(is_reference)))
    candidates = shared_spans.filter(pc.invert(is_reference))
    data, offsets = flatten_texts(candidates["text"])
    matched = _match_windows(index, candidates["text"], window)

    window_stops = offsets[1:] - window + 1
    boundaries = np.unique(
        np.concatenate([run_offsets(matched), offsets, window_stops])
    )
    start = boundaries[:-1]
    stop = boundaries[1:] + window - 1
    row = np.searchsorted(offsets, start, "right") - 1
    is_later = candidates["doc_id"].to_numpy() > candidates["home_id"].to_numpy()
    output_mask = (start < window_stops[row]) & (is_later[row] | ~matched[start])
    row = row[output_mask]
    start = start[output_mask]
    stop = stop[output_mask]
    shift = candidates["start"].to_numpy()[row] - offsets[row]
    raw = data.tobytes()
    ranges = zip(start.tolist(), stop.tolist(), matched[start].tolist())
    unmatched_texts = [None if is_matched else raw[a:b] for a, b, is_matched in ranges]
    return pa.record_batch(
        {
            "doc_id": candidates["doc_id"].take(row),
            "version": candidates["version"].take(row),
            "start": (start + shift).astype(np.int32),
            "stop": (stop + shift).astype(np.int32),
            "text": pa.array(unmatched_texts, pa.binary()),
        }
    )


def _match_windows(index: RunLengthIndex, texts: pa.Array, window: int) -> np.ndarray:
    """Flag each byte that starts a window found in the index. Duplicate texts are matched once."""
    encoded = texts.dictionary_encode()
    (data, offsets), codes = (
        flatten_texts(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    matched = index.matching_statistics(data, offsets, window) == window
    return matched[concat_ranges(offsets[codes], np.diff(offsets)[codes])]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``_spans`` and total their bytes.

    Starts and stops are sorted independently, so there is a gap wherever a start is greater than
    the previous stop.
    """
    starts, stops = col("start"), col("stop")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: ifnull(stop < get(starts, i + 1), lit(True))
    )
    merged = zip_with(
        merged_starts,
        merged_stops,
        lambda a, b: struct(a.alias("start"), b.alias("stop")),
    )
    n_removed = aggregate(
        "_spans", lit(0), lambda acc, span: acc + (span.stop - span.start)
    )
    return (
        spans.groupBy("doc_id", col("version").alias("_version"))
        .agg(
            *(sort_array(collect_list(name)).alias(name) for name in ("start", "stop"))
        )
        .select("doc_id", "_version", merged.alias("_spans"))
        .withColumn("_removed", n_removed)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(data: Column) -> Column:
        starts = array_prepend(spans.stop, 0)
        stops = array_append(spans.start, length(data))
        parts = zip_with(
            starts, stops, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return concat_ws("", parts).cast("binary")

    # Bind the bytes to a lambda argument so they are copied out of the row once, not once per gap.
    return transform(array(text), concat_gaps)[0]
