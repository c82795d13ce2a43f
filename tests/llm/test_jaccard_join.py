import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridebook.llm.batches import sizes_to_offsets
from stridebook.llm.divide_skip import InvertedIndex
from stridebook.llm.jaccard_join import find_similar_pairs, cluster_similar_docs
from stridebook.llm.jobs import near_duplicate_clusters, read_table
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


def assert_matches_brute_force(spark, rows, shingle_words, threshold, **options):
    docs = make_documents(spark, rows, n_shingles="mine", block=1, label="x")
    actual = cluster_similar_docs(
        docs, shingle_words=shingle_words, threshold=threshold, **options
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force.similarity_components(rows, shingle_words, threshold)
    )
    return {row.doc_id: row.component_id for row in actual}


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.integers(1, 400), st.floats(0.3, 1))
def test_divide_skip_finds_sets_meeting_min_overlap(seed, universe_size, density):
    rng = np.random.default_rng(seed)
    query, *sets = (
        np.union1d(np.flatnonzero(mask), 0)
        for mask in rng.random((40, universe_size)) < density
    )
    overlaps = np.array([len(np.intersect1d(query, elements)) for elements in sets])
    min_overlaps = np.maximum(1, overlaps + rng.integers(0, 8, len(sets)))
    candidate_ids = np.union1d(np.flatnonzero(rng.random(len(sets)) < 0.6), 7)
    index = InvertedIndex(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
    )
    expected = [
        (n, overlaps[n]) for n in candidate_ids if overlaps[n] >= min_overlaps[n]
    ]
    assert list(index.reaching(query, candidate_ids, min_overlaps)) == expected


@pytest.mark.parametrize(
    ("size", "threshold", "tile_shingles"),
    [(3, 0.9, 500_000), (3, 0.9, 2000), (5, 0.8, 3000)],
)
def test_clustering_with_similarities_above_and_below_threshold(
    spark, size, threshold, tile_shingles
):
    rng = random.Random(size)
    texts = [random_text(rng, num_words) for num_words in (60, 90, 150)]
    for _ in range(300):
        texts.append(edited(rng, rng.choice(texts), rng.randrange(4), vocabulary=3))
    texts += [random_text(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(60)]
    texts += [
        texts[0].upper(),
        texts[1].replace(" ", "\n\t"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    components = assert_matches_brute_force(
        spark, rows, size, threshold, tile_shingles=tile_shingles, block_bytes=20_000
    )
    assert 40 < len(set(components.values())) < 300


def test_finds_similar_pairs_across_tiles(spark, many_partitions):
    # Every word is common, so all sets land in a few buckets, and few pairs meet the threshold.
    rng = random.Random(4)
    texts = [" ".join(rng.sample("abcdefghijklmnopqr", 9)) for _ in range(250)]
    components = assert_matches_brute_force(
        spark, with_doc_ids(texts), 1, 0.8, tile_shingles=600
    )
    assert 100 < len(set(components.values())) < 240


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(6)
    texts = [random_text(rng, 120), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts += [edited(rng, texts[0], rng.randrange(4), vocabulary=3) for _ in range(120)]
    shingle_sets = [
        (n, shingles)
        for n, text in enumerate(texts)
        if (shingles := brute_force.shingles(text, 5))
    ]
    first_ids = {shingles: n for n, shingles in reversed(shingle_sets)}
    exact_pairs = [
        (n, first_ids[shingles], 1.0)
        for n, shingles in shingle_sets
        if n != first_ids[shingles]
    ]
    similar_pairs = list(
        brute_force.links([(n, shingles) for shingles, n in first_ids.items()], 0.8)
    )

    actual = find_similar_pairs(
        make_documents(spark, with_doc_ids(texts)), tile_shingles=1000
    ).collect()
    assert len(similar_pairs) > 500 and sorted_tuples(actual) == sorted_tuples(
        exact_pairs + similar_pairs
    )


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[3:])]
    assert assert_matches_brute_force(spark, with_doc_ids(texts), 3, 0.9) == {
        0: 0,
        1: 0,
        2: 2,
    }


def test_very_long_texts_and_duplicate_or_null_ids(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 150_000)
    short_text = random_text(rng, 40)
    same_prefix_text = f"{long_text[: len(long_text) // 2]} {random_text(rng, 75_000)}"
    rows = [
        (1, long_text),
        (2, edited(rng, long_text, 99)),
        (3, same_prefix_text),
        (None, short_text),
        (None, long_text),
    ]
    components = assert_matches_brute_force(
        spark,
        [*rows, (8, short_text), (8, short_text), (8, long_text), (9, short_text)],
        5,
        0.8,
    )
    assert components == {1: 1, 2: 1, 3: 3, 8: 1, 9: 1, None: None}


def test_empty_table(spark):
    assert cluster_similar_docs(make_documents(spark, [])).collect() == []
    assert find_similar_pairs(make_documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, season):
    rows = id_text_pairs(read_table(spark, season, "documents"))
    actual = near_duplicate_clusters(spark, season).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force.similarity_components(rows, 3, 0.9)
    )
