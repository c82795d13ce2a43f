import math
import random
from itertools import accumulate, chain, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridebook.llm.jobs import packing_plan, read_table
from stridebook.llm.packing import (
    assemble_sequences,
    encode_and_split,
    fill_sequences,
    pack_pieces,
)
from stridebook.llm.tokens import Encoder
from tests.llm.brute_force import crc32, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sorted_tuples,
    with_doc_ids,
    id_text_pairs,
    random_text,
)


def assert_packed(packed_rows, input_rows, capacity):
    """Assert that all pieces are present and each sequence is contiguous and within capacity."""
    expected = [
        (doc_id, start // capacity, start, len(piece_tokens), crc32(piece_tokens))
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in input_rows)
        for start in range(0, len(ids), capacity)
        for piece_tokens in [ids[start : start + capacity]]
    ]
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(expected)
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in pieces))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_every_length_is_used_exactly_once(case):
    capacity, lengths = case
    sequences = fill_sequences(np.array(lengths, np.int64), capacity)
    assert sorted(chain.from_iterable(sequences)) == sorted(lengths)
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([60, 40, 39], [[60, 40], [39]]),
        # Best fit alone would pack 45 with 50 and need three sequences.
        ([50, 45, 35, 25, 25, 20], [[50, 25, 25], [45, 35, 20]]),
        ([70, 13, 11, 6, 29], [[70, 13, 11, 6], [29]]),
        # Pieces cannot be reused: an exact fit would need two 15s or three 10s.
        ([70, 15, 10, 10], [[70, 15, 10], [10]]),
        ([10] * 25, [[10] * 10, [10] * 10, [10] * 5]),
    ],
)
def test_prefers_exact_fit_over_best_fit(lengths, expected):
    sequences = fill_sequences(np.array(lengths), 100)
    assert [sorted(sequence, reverse=True) for sequence in sequences] == expected


@pytest.mark.parametrize("length", [0, 101, np.nan])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="length from 1 to 100"):
        fill_sequences(np.array([length]), 100)


def test_packs_edge_case_documents_in_multiple_groups(spark, many_partitions):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(30)) for _ in range(300)]
    rows = with_doc_ids(
        [*texts, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(rng, 20_000)]
    )
    rows += [rows[0], (None, "no id")]
    pieces_df = encode_and_split(
        make_documents(spark, rows, length="mine", piece=9), Encoder(), 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS offset", "1 AS `group`"),
        64,
        group_size=200,
    )
    packed_rows = packed_df.collect()
    assert_packed(packed_rows, rows, 64)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )


def test_empty_table(spark):
    assert (
        pack_pieces(encode_and_split(make_documents(spark, []), Encoder())).collect()
        == []
    )


def test_sample_corpus_packing_is_near_optimal(spark, season):
    packed_rows = packing_plan(spark, season).collect()
    assert_packed(
        packed_rows, id_text_pairs(read_table(spark, season, "documents")), 4096
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 4096)
    assert len({row.sequence_id for row in packed_rows}) <= min_sequences + 1
