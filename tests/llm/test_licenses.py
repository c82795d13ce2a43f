import random

import pytest

from stridebook.llm.jobs import license_report, read_table
from stridebook.llm.license_templates import FAMILY_PHRASES, NOTICES, Template
from stridebook.llm.licenses import scan_licenses
from tests.llm.brute_force import words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sorted_tuples,
    with_doc_ids,
    id_text_pairs,
    random_text,
)

MIT = next(notice for notice in NOTICES if notice.label == "mit")


def expected_base_stats(doc_id, text):
    doc_words = words(text)
    matches = [
        (start, phrase.label)
        for phrase in FAMILY_PHRASES
        for phrase_words in [words(phrase.wording)]
        for start in range(len(doc_words))
        if doc_words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(doc_words), len(matches), first, last, labels


def test_matches_phrases_at_any_position(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all rights",
        "Reserved.",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    long_text = f"{random_text(rng, 200_000)} all\nrights_reserved"
    rows = with_doc_ids(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "cc by",
            "cc",
            "ccé by",
            "general publ\u0130c license",
            long_text,
        ]
    )
    rows += [(0, "cc by cc by"), (0, "cc by cc by"), (None, "All rights reserved")]
    make_documents(spark, rows, words=1, row="r", size=2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    report = license_report(spark, str(tmp_path)).collect()
    assert sorted_tuples(row[:6] for row in report) == sorted_tuples(
        expected_base_stats(*r) for r in rows
    )


def test_matches_edited_notices_but_not_scrambled_ones(spark):
    notice = words(MIT.wording)
    edited = [*notice[:12], "and", "friends", *notice[12:25], *notice[28:]]
    chunks = [notice[start : start + 3] for start in range(0, len(notice), 3)]
    scrambled = [word for chunk in reversed(chunks) for word in chunk]
    with_gap = [*notice[:23], *["filler"] * 40, *notice[23:]]
    texts = [
        " ".join(["so", "then", *variant, "end"])
        for variant in (notice, edited, scrambled, with_gap)
    ]
    scanned_df = scan_licenses(
        make_documents(spark, with_doc_ids([*texts, texts[0] * 2])), [MIT]
    ).orderBy("doc_id")
    exact, fuzzy, *others, repeated = (row.matches for row in scanned_df.collect())

    num_words = len(notice)
    assert exact == [(2, 2 + num_words, 0, "mit", 1.0)]
    assert fuzzy == [
        (2, 2 + len(edited), 0, "mit", pytest.approx((num_words - 3) / num_words))
    ]
    assert others == [[], []]
    assert [match.score for match in repeated] == [1, 1]


def test_supports_short_and_self_overlapping_custom_templates(spark):
    templates = [Template("one", "Copyleft"), Template("echo", "la la la la")]
    result = scan_licenses(
        make_documents(spark, [(1, "la la la la la copyleft")]), templates
    ).first()
    assert [(m.label, m.start) for m in result.matches] == [
        ("echo", 0),
        ("echo", 1),
        ("one", 5),
    ]


def test_empty_table_and_empty_template(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_documents(spark, []), [Template("none", "...")])


def test_license_report_on_sample_corpus(spark, season):
    texts = dict(id_text_pairs(read_table(spark, season, "documents")))
    report = license_report(spark, season).collect()
    assert sorted(row[:6] for row in report) == sorted(
        expected_base_stats(*doc) for doc in texts.items()
    )
    for row in report:
        labels = set(row.labels.split(","))
        assert labels | {""} >= set(row.base_labels.split(","))
        assert ("mit" in labels) == (
            "mit license" in " ".join(words(texts[row.doc_id]))
        )
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
