import random

import numpy as np
import pytest

from stridebook.llm.classifier_chain import SparseBinaryMatrix, fit_chain, predict_chain
from stridebook.llm.jobs import read_table, toxicity_scores
from stridebook.llm.toxicity import (
    CATEGORY_SEEDS,
    score_toxicity,
    train_toxicity,
    with_categories,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_doc_ids, random_text

LABELLED_SCHEMA = "text string, rude int, menacing int"


@pytest.fixture(scope="module")
def model(spark):
    # "zorch" and any word starting with "grumb" are placeholders for toxic words.
    rng = random.Random(1)
    rows = [(None, 0, 0), ("zorch", None, 1), ("zorch grumble", None, None)]
    for _ in range(600):
        rude, menacing = (int(rng.random() < 0.2) for _ in range(2))
        toxic_suffix = f" Grumb{rng.randrange(10**6)}," * rude + " zorch!" * menacing
        rows.append((random_text(rng, 30, 300) + toxic_suffix, rude, menacing))
    return train_toxicity(
        spark.createDataFrame(rows + rows[:50], LABELLED_SCHEMA), ["rude", "menacing"]
    )


def test_distinguishes_categories_at_any_text_position(spark, model):
    long_text = random_text(random.Random(2), 300_000, 300)
    rows = with_doc_ids(
        [
            "w1 GRUMBLING w2",
            "zorch",
            f"{long_text} grumbly zorch",
            long_text,
            *EDGE_CASE_TEXTS,
        ]
    )
    docs = make_documents(
        spark, rows + [rows[-1], (None, "w1")], is_toxic="mine", rude_score=7, other=1
    )
    scored_rows = score_toxicity(docs, model).orderBy("doc_id").collect()[1:]
    predictions = [
        (row.is_toxic, row.rude_score > 0.5, row.menacing_score > 0.5)
        for row in scored_rows
    ]
    assert predictions[:3] == [
        (True, True, False),
        (True, False, True),
        (True, True, True),
    ]
    assert predictions[3:] == [(False, False, False)] * (len(EDGE_CASE_TEXTS) + 2)
    assert all(row.other == 1 for row in scored_rows)


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    empty_model = train_toxicity(
        spark.createDataFrame([], LABELLED_SCHEMA), ["rude", "menacing"]
    )
    assert score_toxicity(make_documents(spark, [(1, "zorch")]), empty_model).first()[
        2:
    ] == (False, 0, 0)


def test_chain_downweights_overfitted_upstream_model():
    num_rows = 300
    row_indices = np.arange(num_rows)
    folds = np.arange(num_rows) % 3
    target = np.random.default_rng(0).integers(0, 2, num_rows)

    def fit_upstream_weight(column_indices):
        features = SparseBinaryMatrix(
            row_indices, column_indices, num_rows, exposure=np.zeros(num_rows)
        )
        chain = fit_chain(
            features, np.array([target] * 2, float), folds, np.ones((4, num_rows), bool)
        )
        assert ((predict_chain(chain, features) > 0.5) == target).all()
        return chain[1].of_inputs[-1]

    # With a unique feature per row, the first model can only memorise its training data.
    assert fit_upstream_weight(row_indices) < 0.5 < 2 < fit_upstream_weight(target)


def test_held_out_precision_and_recall(spark, large_season):
    docs, labels = (
        read_table(spark, large_season, name) for name in ("documents", "labels")
    )
    labelled_df = with_categories(docs.join(labels, "doc_id"))
    held_out_filter = "pmod(hash(text), 4) = 0"
    trained_model = train_toxicity(
        labelled_df.filter(f"NOT {held_out_filter}"), [*CATEGORY_SEEDS, "toxic"]
    )
    scored_df = score_toxicity(labelled_df.filter(held_out_filter), trained_model)
    precision, recall, prose_recall = scored_df.selectExpr(
        "avg(toxic) FILTER (WHERE is_toxic)",
        "avg(int(is_toxic)) FILTER (WHERE toxic = 1)",
        "avg(int(is_toxic)) FILTER (WHERE toxic = 1 AND quality = 1)",
    ).first()
    # Some low-quality texts are labelled toxic but only repeat harmless words, which limits recall.
    assert precision > 0.97 and recall > 0.85 and prose_recall > 0.95


def test_every_document_is_scored(spark, season):
    scored_rows = toxicity_scores(spark, season).collect()
    assert (
        len({row.doc_id for row in scored_rows})
        == read_table(spark, season, "documents").count()
    )
    assert 0.05 < np.mean([row.is_toxic for row in scored_rows]) < 0.2
