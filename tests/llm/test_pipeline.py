import random

import pytest

import corpus_pipeline
from stridebook.llm import stages
from stridebook.llm.jobs import read_table
from stridebook.llm.stages import run_stages
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    batch_gauge,
    edited,
    make_documents,
    make_large_partition,
    with_doc_ids,
    id_text_pairs,
    random_text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_folder(spark, data_dir, rows, toxic_ids=(), benchmark_items=()):
    docs = make_documents(
        spark, rows, spans="mine", kept=1, is_toxic=True, rest=2.5, **{"a.b": 0}
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(100, 300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_documents(
        spark, with_doc_ids(benchmark_items)
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    clean_text, passage, item, other_item = (
        random_text(rng, num_words) for num_words in (200, 60, 20, 13)
    )
    prefix = random_text(rng, 300)
    long_text = random_text(rng, 3000)
    test_docs = {
        1: clean_text,
        2: clean_text,
        3: edited(rng, clean_text, 2),
        # "zorch" is a placeholder for a toxic word.
        4: f"{random_text(rng, 50)} zorch",
        5: f"{random_text(rng, 300)}.{passage}",
        6: f"{prefix}!{passage}",
        7: f"{random_text(rng, 30)} {item}",
        8: f"{long_text} {other_item}",
        9: None,
        10: "",
        11: passage,
    }
    toxic_ids = range(100, 140)
    labelled_docs = {
        n: random_text(rng, 40) + " zorch" * (n in toxic_ids) for n in range(100, 300)
    }
    rows = [*test_docs.items(), *labelled_docs.items(), (1, clean_text)]
    data_dir = write_folder(
        spark, tmp_path / "data", rows, toxic_ids, [item, other_item]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, output=f"{tmp_path}/out")

    expected = test_docs | labelled_docs
    stage_changes = [
        ({4, *toxic_ids}, {}),
        ({2, 3}, {}),
        ({11}, {6: f"{prefix}!"}),
        ({7}, {8: f"{long_text} "}),
    ]
    for name, (dropped_ids, trimmed_docs) in zip(STAGE_NAMES, stage_changes):
        expected = {
            n: text
            for n, text in (expected | trimmed_docs).items()
            if n not in dropped_ids
        }
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert dict(id_text_pairs(stage_df)) == expected
        assert stage_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        assert stage_df.filter(
            "n_chars != length(text) OR spans != 'mine' OR rest != 2.5"
        ).isEmpty()

    tokens_by_doc = {}
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    assert tokens_by_doc == {
        doc_id: token_ids(text) for doc_id, text in expected.items()
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path / "data", with_doc_ids("abc"))
    calls = []

    def first_stage(_spark, docs, _data_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(_spark, docs, _data_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs

    stages = [("first", first_stage), ("second", second_stage)]
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InterruptedError):
        run_stages(spark, data_dir, stages, output_dir)
    assert run_stages(spark, data_dir, stages, output_dir).count() == 2
    assert calls == ["first", "second", "second"]


def test_packing_encodes_large_partition_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(stages, "Encoder", batch_gauge)
    batch_sizes = [
        row.ids[0]
        for row in stages.pack_sequences(
            spark, make_large_partition(spark), ""
        ).collect()
    ]
    assert len(batch_sizes) == 300 and max(batch_sizes) < 8_000_000
