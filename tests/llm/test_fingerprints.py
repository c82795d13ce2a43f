import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from stridebook.llm.fingerprints import (
    IBLT_WIDTH,
    serialize_iblt,
    compare_versions,
    paragraph_digests,
    decode_iblt,
    subtract_iblt,
    with_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_doc_ids


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def distinct_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def compared(spark, versions):
    df = spark.createDataFrame(versions, "old string, new string").withColumn(
        "difference", lit(1)
    )
    digests = (
        paragraph_digests(col(name)).alias(f"of_{name}") for name in ("old", "new")
    )
    return (
        compare_versions(df, "old", "new")
        .select("old", "new", "difference.*", *digests)
        .collect()
    )


def test_iblt_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(1)
    versions = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for size in rng.choices([2, 10, 40, 300], k=200):
        versions.append(
            tuple(make_paragraphs(rng.choices(range(size), k=size)) for _ in range(2))
        )
    results = compared(
        spark,
        [
            *versions,
            (make_paragraphs(range(20_000)), make_paragraphs(range(10_000, 30_000))),
        ],
    )

    for row in results:
        old, new = distinct_paragraphs(row.old), distinct_paragraphs(row.new)
        assert row.decoded
        assert row.removed == sorted(set(row.of_old) - set(row.of_new))
        assert row.added == sorted(set(row.of_new) - set(row.of_old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert len({row.width for row in results}) >= 4


def test_small_edit_to_long_text_decodes_from_stored_fingerprints(spark):
    texts = [
        make_paragraphs(range(5000)),
        make_paragraphs(range(2, 5003)),
        make_paragraphs(range(4000, 9000)),
    ]
    fingerprints_df = with_fingerprints(make_documents(spark, with_doc_ids(texts)))
    pivoted_df = fingerprints_df.groupBy().pivot("doc_id").agg(first("fingerprint"))
    small_diff, large_diff, num_cells = pivoted_df.select(
        decode_iblt(subtract_iblt(col("0"), col("1"))),
        decode_iblt(subtract_iblt(col("0"), col("2"))),
        F.size("0"),
    ).first()
    assert (
        small_diff.decoded,
        len(small_diff.removed),
        len(small_diff.added),
        num_cells,
    ) == (True, 2, 3, 3 * IBLT_WIDTH)
    assert not large_diff.decoded


def test_fingerprints_match_only_for_equal_paragraph_sets(spark):
    texts = ["a\nb", "a\nb", " b\r\n\na\na", "a\nc", "a b", None, ""]
    docs = with_fingerprints(
        make_documents(spark, with_doc_ids(texts), fingerprint="mine")
    ).orderBy("doc_id")
    fingerprints = [
        row[0] for row in docs.select(serialize_iblt(col("fingerprint"))).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
    ]


def test_empty_table_and_null_id(spark):
    assert with_fingerprints(make_documents(spark, [])).collect() == []
    assert (
        len(with_fingerprints(make_documents(spark, [(None, "a")])).first().fingerprint)
        == 3
    )
