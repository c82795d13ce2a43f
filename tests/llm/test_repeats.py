import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridebook.llm import distributing, repeats
from stridebook.llm.batches import flatten_texts
from stridebook.llm.jobs import read_table, repeat_report
from stridebook.llm.repeats import decode_kept_text, remove_repeats
from stridebook.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    make_documents,
    sorted_tuples,
    with_doc_ids,
    id_text_pairs,
    random_text,
)

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


def flat(texts):
    return flatten_texts(pa.array(texts, pa.binary()))


def assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    actual = remove_repeats(
        make_documents(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    assert sorted_tuples(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept or b""))
        for row in actual
    ) == sorted_tuples(brute_force.repeats_removed(rows, min_bytes))


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffix_array_sorts_suffixes(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.int16)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SHORT_BYTE_STRINGS, max_size=4),
    st.lists(SHORT_BYTE_STRINGS, max_size=4),
    st.integers(1, 9),
)
def test_matching_statistics_returns_longest_match_lengths(texts, queries, max_length):
    def longest_match_length(window):
        sizes = range(1, len(window) + 1)
        return max(
            [
                0,
                *(
                    size
                    for size in sizes
                    if any(window[:size] in text for text in texts)
                ),
            ]
        )

    actual = RunLengthIndex(*flat(texts)).matching_statistics(
        *flat(queries), max_length
    )
    assert actual.tolist() == [
        longest_match_length(q[start : start + max_length])
        for q in queries
        for start in range(len(q))
    ]


def test_duplicate_texts_add_few_index_runs():
    text = random_text(random.Random(0), 300).encode()
    assert (
        RunLengthIndex(*flat([text] * 50)).runs
        <= RunLengthIndex(*flat([text])).runs + 4
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 8 << 10])
def test_deduplicates_copies_edits_and_shared_passages(
    spark, many_partitions, block_bytes
):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    line = "a line of just thirty-five bytes. é"
    texts = [random_text(rng, rng.randrange(5, 300)) for _ in range(40)]
    texts += [edited(rng, rng.choice(texts), rng.randrange(4)) for _ in range(40)]
    texts += [
        f"{random_text(rng, 9, 3)} {rng.choice([passage, line])} {random_text(rng, 9, 3)}"
        for _ in texts
    ]
    texts += [
        "é" * 400,
        "ü" + "é" * 30,
        "ab" * 3000,
        "ba" * 24 + "b",
        "ba" * 25,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = rng.sample(range(-(2**40), 2**40), len(texts))
    assert_matches_brute_force(
        spark, list(zip(doc_ids, texts)), block_bytes=block_bytes
    )


@pytest.mark.parametrize("min_bytes", [1, 7, 16])
def test_small_alphabet_with_mostly_shared_anchors(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, with_doc_ids(texts), min_bytes, block_bytes=2048)


def test_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 30) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (3, text_b),
        (None, text_c),
        (None, text_a),
        (9, text_c),
    ]
    assert_matches_brute_force(spark, rows)


def test_preserves_intra_document_repeats_in_very_long_texts(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60_000)
    assert_matches_brute_force(
        spark,
        with_doc_ids([passage + passage, edited(rng, passage, 30), passage[1000:1050]]),
    )


def test_empty_table_and_column_name_conflicts(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
    docs = make_documents(
        spark, with_doc_ids(["z" * 60] * 2), spans="mine", start=7, block="b", version=1
    )
    duplicate = (
        remove_repeats(docs.selectExpr("*", "5 AS `a.b`")).filter("doc_id = 1").first()
    )
    assert duplicate["a.b"] == 5
    assert (duplicate.spans, duplicate.start, duplicate.block, duplicate.version) == (
        [(0, 60)],
        7,
        "b",
        1,
    )


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    # The two accented characters share their first UTF-8 byte.
    docs = make_documents(
        spark, with_doc_ids(["y" * 50 + "é", "y" * 50 + "è!", None, ""])
    )
    assert dict(id_text_pairs(decode_kept_text(remove_repeats(docs)))) == {
        0: "y" * 50 + "é",
        1: "!",
        2: None,
        3: "",
    }


def test_decoding_drops_invalid_utf8_bytes(spark):
    # Deliberately corrupted synthetic text, built from UTF-8 boundary byte values.
    rng = random.Random(3)
    boundary_bytes = bytes.fromhex("00617f808f909fa0bdbfc0c2dfe0e1edeff0f1f4f5ff")
    corrupted_texts = [
        bytes(rng.choices(boundary_bytes, k=12)) for _ in range(3000)
    ] + [b"\xef\xbf\xbd\xbd"]
    df = spark.createDataFrame(
        list(enumerate(corrupted_texts)), "doc_id long, kept binary"
    )
    expected = [text.decode(errors="ignore") for text in corrupted_texts]
    assert dict(id_text_pairs(decode_kept_text(df))) == dict(enumerate(expected))


def test_span_removal_plan_has_no_python_udfs(spark, capsys):
    decode_kept_text(
        remove_repeats(make_documents(spark, with_doc_ids(["z" * 60] * 2)))
    ).explain()
    plan = capsys.readouterr().out
    assert "Arrow" not in plan and "Python" not in plan


def test_stalled_worker_times_out_instead_of_blocking_job(spark, monkeypatch):
    def stall(batches, **_):
        time.sleep(40)
        yield from ()

    monkeypatch.setattr(distributing, "_STALL_SECONDS", 5)
    monkeypatch.setattr(repeats, "_match", stall)
    with pytest.raises(Exception, match="idle timeout|worker exited unexpectedly"):
        remove_repeats(make_documents(spark, with_doc_ids(["z" * 60] * 2)))


def test_repeat_report_on_sample_corpus(spark, season):
    expected = brute_force.repeats_removed(
        id_text_pairs(read_table(spark, season, "documents")), 50
    )
    assert sorted_tuples(repeat_report(spark, season).collect()) == sorted_tuples(
        (*stats, hashlib.sha256(kept_bytes).hexdigest())
        for *stats, kept_bytes in expected
    )
