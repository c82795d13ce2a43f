import random
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from stridebook.llm import tokens
from stridebook.llm.jobs import read_table, token_export
from stridebook.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from stridebook.llm.tokens import Encoder
from tests.llm.brute_force import crc32, token_ids, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    batch_gauge,
    make_documents,
    make_large_partition,
    with_doc_ids,
    id_text_pairs,
    random_text,
)

# Fragments whose tokenization may depend on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *"aΣe'sé1.! \n\x1c\x85\u00a0\u0301\u2003",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    small_cache_encoder = Encoder()
    rng = random.Random(1)
    for text in (random_text(rng, 200, 400) for _ in range(6)):
        assert encode_texts(small_cache_encoder, [text]) == [token_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    filename = "byte_bpe_50k.json"
    texts = ["two  words\n\nand more", *EDGE_CASE_TEXTS]
    assert encode_texts(Encoder(tokenizer_file(filename)), texts) == [
        token_ids(text, filename) for text in texts
    ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_parquet_layout(
    spark, many_partitions, encoder, tmp_path, encoding, stored_as
):
    rng = random.Random(2)
    texts = [random_text(rng, 100) for _ in range(600)] + [
        *EDGE_CASE_TEXTS,
        random_text(rng, 80_000),
    ]
    rows = [(None, "no id"), (-9, "a"), (-9, "a"), (-9, "b"), *with_doc_ids(texts)]
    docs = make_documents(spark, rng.sample(rows, len(rows)), ids="mine", shard=3)
    write_token_store(
        docs, str(tmp_path), encoder, encoding=encoding, row_group_bytes=20_000
    )

    encoded_docs = [token_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    actual = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]

    footers = [
        pq.ParquetFile(path).metadata for path in tmp_path.glob("tokens/*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    column = max(footers, key=lambda footer: footer.num_rows).row_group(0).column(4)
    assert stored_as in " ".join(column.encodings)
    assert column.has_column_index and column.has_offset_index

    token_stream = list(chain.from_iterable(encoded_docs))
    for start, stop in [
        (0, 1),
        (700, 90_000),
        (len(token_stream) - 5, len(token_stream) + 5),
        (40, 40),
    ]:
        chunks = (
            read_token_range(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:stop
        ]


def test_encodes_large_shard_in_small_batches(spark, tmp_path):
    write_token_store(make_large_partition(spark), str(tmp_path), batch_gauge())
    batch_sizes = [
        row.ids[0] for row in read_token_store(spark, str(tmp_path)).collect()
    ]
    assert len(batch_sizes) == 300 and max(batch_sizes) < 8_000_000


def test_empty_store_is_readable_and_not_overwritten(spark, encoder, tmp_path):
    write_token_store(make_documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_documents(spark, [(1, "a")]), str(tmp_path), encoder)


def test_token_export_on_sample_corpus(spark, season, tmp_path, capsys):
    rows = sorted(id_text_pairs(read_table(spark, season, "documents")))
    encoded_docs = [token_ids(text) for _, text in rows]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert sorted(token_export(spark, season, output=str(tmp_path)).collect()) == [
        (row[0], start, len(ids), crc32(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    read_token_store(spark, str(tmp_path)).filter("doc_id = 7").drop("ids").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan
