import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridebook.llm.decontamination import decontaminate
from stridebook.llm.jobs import contamination_report, read_table
from stridebook.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_doc_ids,
    id_text_pairs,
    random_text,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=25).map(bytes)


def benchmark(spark, items):
    return make_documents(spark, items, spans="extra").withColumnRenamed(
        "doc_id", "item_id"
    )


@given(st.lists(SYMBOLS, max_size=5), SYMBOLS)
def test_automaton_tracks_longest_match(sequences, stream):
    def longest_match_length(prefix):
        sizes = range(1, len(prefix) + 1)
        return max(
            [
                0,
                *(
                    n
                    for n in sizes
                    if any(prefix[-n:] in sequence for sequence in sequences)
                ),
            ]
        )

    lengths = [length for _, length in SuffixAutomaton(sequences).follow(stream)]
    assert lengths == [
        longest_match_length(stream[: i + 1]) for i in range(len(stream))
    ]


@pytest.mark.parametrize("shard_bytes", [2 << 20, 400])
def test_overlapping_long_and_short_items_match_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    items = with_doc_ids(
        [random_text(rng, rng.randrange(4, 14), 4) for _ in range(20)] + EDGE_CASE_TEXTS
    )
    items += [items[0], (3, "W0, w0!w0"), (None, "nameless item")]
    texts = [
        random_text(rng, rng.randrange(60), 5).replace(" w1", "-W1") for _ in range(150)
    ]
    rows = with_doc_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "k i a b",
            "a nameless item",
            random_text(rng, 20_000, 6),
        ]
    )
    docs = make_documents(spark, rows + rows[:5], n_hit="mine", items=1, kept="kept")
    result = decontaminate(
        docs, benchmark(spark, items), window=6, shard_bytes=shard_bytes
    ).collect()

    assert len(result) == len(rows) + 5
    for row in result:
        n_words, hit_positions, item_ids = brute_force.benchmark_hits(
            rows[row.doc_id][1], items, 6
        )
        assert (row.n_words, row.n_hit, row["items"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            i for span in row.spans for i in range(span.start, span.stop)
        } == hit_positions
        assert (row.contaminated, row.kept) == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= n_words,
            "kept",
        )


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    passage = " ".join(f"Q{n}" for n in range(15))
    items = [(1, passage), (2, "brief item")]
    # With 38 other words, the two-word item covers exactly 5% of the document.
    texts = [
        "é " * 400 + f"({passage}) end",
        "é " * 39 + "brief item.",
        "é " * 38 + "brief item.",
    ]
    result = decontaminate(
        make_documents(spark, with_doc_ids([*texts, None])), benchmark(spark, items)
    )
    result = result.orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        "é " * 400 + "() end",
        texts[1],
        "é " * 38 + ".",
        None,
    ]
    assert [row.contaminated for row in result] == [False, False, True, False]
    assert result[0].spans[0].longest == 15


def test_matches_do_not_cross_item_or_document_boundaries(spark):
    docs = (
        make_documents(spark, with_doc_ids(["b c d", "x a", "b c"]))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result = decontaminate(
        docs, benchmark(spark, with_doc_ids(["a b c", "d e f"])), window=3
    )
    assert result.filter("n_hit > 0").collect() == []


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    row = decontaminate(
        make_documents(spark, [(None, "a b")]), benchmark(spark, [])
    ).first()
    assert (row.text, row.n_words, row.n_hit, row["items"]) == ("a b", 2, 0, [])


def test_report_matches_brute_force_on_sample_corpus(spark, season):
    texts = dict(id_text_pairs(read_table(spark, season, "documents")))
    items = read_table(spark, season, "benchmark").collect()
    report = contamination_report(spark, season).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        n_words, hit_positions, item_ids = brute_force.benchmark_hits(
            texts[row.doc_id], items
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert row[1:5] == (n_words, len(hit_positions), len(item_ids), digest)
