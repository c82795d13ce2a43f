"""Score documents by toxicity category with a classifier chain.

Documents are represented by binary features called *markers*: words and word prefixes that are
significantly more common in toxic training documents. Prefixes generalise to inflections and
compounds unseen in training. Spark counts and selects the features; scoring needs no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from stridebook.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    split_batches,
    elements,
    to_list_array,
    segment_ids,
    run_offsets,
)
from stridebook.llm.classifier_chain import (
    LogisticModel,
    SparseBinaryMatrix,
    fit_chain,
    predict_chain,
)
from stridebook.llm.distributing import CachedBroadcast, with_batch_columns, store
from stridebook.llm.words import (
    LOWER_CASE_NO_PUNCTUATION,
    word_prefixes,
    hash_each,
    split_words,
)
from stridebook.operators.frames import union_by_name
from stridebook.sinks.tables import release

# English seed words used to assign categories to documents already labelled toxic.
CATEGORY_SEEDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
_PREFIX_BYTES = (4, 5, 6, 7)
# G-test critical value for p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1


class ToxicityModel(NamedTuple):
    """A fitted classifier chain with its categories (in chain order) and marker hashes."""

    categories: Sequence[str]
    markers: np.ndarray
    chain: list[LogisticModel]
    # Caps the length feature to avoid extrapolating beyond the longest training text.
    max_exposure: float


def with_categories(
    labelled_df: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Derive a 0/1 column per category from the ``toxic`` label using weak supervision.

    A toxic document is in a category if it contains any of its seed words. Null labels stay null.
    """

    def contains_any(words: Sequence[str]) -> Column:
        pattern = rf"(?i)\b({'|'.join(map(re.escape, words))})\b"
        return coalesce("text", lit("")).rlike(pattern).cast("int")

    toxic = col("toxic").cast("int")
    return labelled_df.withColumns(
        {name: toxic * contains_any(words) for name, words in seeds.items()}
    )


def train_toxicity(
    labelled_df: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 30_000,
    max_markers: int = 1000,
    folds: int = 3,
) -> ToxicityModel:
    """Train a classifier chain on ``text`` and a 0/1 column per category, in ``categories`` order.

    At most ``max_examples`` distinct texts are sampled by hash, and each model uses at most
    ``max_markers`` markers. Texts are deduplicated and labelled positive if any duplicate is. Null
    labels are excluded from their category's training, and null text is treated as empty. A
    category with no positive examples (e.g. with empty input) is never predicted.
    """
    labels = [col(name).cast("double") for name in categories]
    hashed_df = labelled_df.filter(coalesce(*labels).isNotNull()).select(
        xxhash64("text").alias("draw"), "text", array(*labels).alias("targets")
    )
    sampled_df = hashed_df.select("draw").distinct().orderBy("draw").limit(max_examples)
    targets = array(*(F.max(col("targets")[n]) for n in range(len(categories))))
    train_df = store(
        hashed_df.filter(
            col("draw") <= lit(sampled_df.select(F.max("draw")).first()[0])
        )
        .groupBy("draw", "text")
        .agg(targets.alias("targets"))
        .withColumn("fold", pmod("draw", lit(folds)))
        .withColumn("positive", array_max("targets"))
    )
    selected = _select_features(train_df, folds, max_markers)
    markers, marker_indices = np.unique(
        selected["feature"].to_numpy(), return_inverse=True
    )
    feature_mask = np.zeros((folds + 1, len(markers)), bool)
    feature_mask[selected["left_out"].to_numpy(), marker_indices] = True

    def featurize(chunk: pa.RecordBatch) -> list:
        _, matrix = _build_feature_matrix(chunk["text"], markers)
        offsets = sizes_to_offsets(np.bincount(matrix.row, minlength=len(chunk)))
        return [to_list_array(matrix.column.astype(np.int32), offsets), matrix.exposure]

    features_df = with_batch_columns(
        train_df, featurize, "held array<int>, exposure double", without=["text"]
    )
    table = features_df.toArrow().sort_by("draw")
    release(train_df)
    columns, offsets = elements(table["held"])
    matrix = SparseBinaryMatrix(
        segment_ids(offsets), columns, len(markers), table["exposure"].to_numpy()
    )
    targets = elements(table["targets"])[0].reshape(-1, len(categories)).T
    chain = fit_chain(matrix, targets, table["fold"].to_numpy(), feature_mask)
    return ToxicityModel(
        tuple(categories), markers, chain, matrix.exposure.max(initial=0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full text, adding ``is_toxic`` and a ``<category>_score`` column per category.

    A document is toxic if any category's probability exceeds ``threshold``. Null and empty texts
    are scored like any text without markers. Rows are scored independently, so duplicates get the
    same scores. Existing columns with these names are overwritten; other columns are preserved.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    def score_batch(chunk: pa.RecordBatch) -> list:
        _, markers, chain, max_exposure = broadcast_model.get()
        _, matrix = _build_feature_matrix(chunk["text"], markers)
        scores = predict_chain(
            chain, matrix._replace(exposure=matrix.exposure.clip(0, max_exposure))
        )
        return [scores.max(axis=0) > threshold, *scores]

    score_schema = ", ".join(f"`{name}_score` double" for name in model.categories)
    return with_batch_columns(docs, score_batch, f"is_toxic boolean, {score_schema}")


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, SparseBinaryMatrix]:
    """Return ``features`` (by default, all in ``texts``) and the binary document-feature matrix."""
    words = split_words(texts, LOWER_CASE_NO_PUNCTUATION)
    word_hashes = hash_each(words.vocabulary.to_numpy(zero_copy_only=False))
    prefixes = (word_prefixes(words.vocabulary, size) for size in _PREFIX_BYTES)
    vocab_features = np.stack(
        [word_hashes, *(np.where(p, p, word_hashes) for p in prefixes)], axis=1
    )
    hashes = pa.array(vocab_features.view(np.int64).ravel())
    features = hashes.unique().to_numpy() if features is None else features
    columns = pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    columns = columns.reshape(vocab_features.shape)

    has_feature = (columns >= 0).any(axis=1)[words.codes]
    matches = columns[words.codes[has_feature]]
    coords = np.sort(
        (segment_ids(words.bounds)[has_feature, None] << 32 | matches)[matches >= 0]
    )
    coords = coords[run_offsets(coords)[:-1]]
    exposure = np.log10(1 + np.diff(words.bounds))
    return features, SparseBinaryMatrix(
        coords >> 32, coords & 0xFFFFFFFF, len(features), exposure
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of total and positive documents per fold and feature."""
    for chunk in split_batches(batches, CHUNK_BYTES // 2):
        for fold in chunk["fold"].unique():
            fold_batch = chunk.filter(pc.equal(chunk["fold"], fold))
            features, matrix = _build_feature_matrix(fold_batch["text"])
            positive_columns = matrix.column[
                fold_batch["positive"].to_numpy()[matrix.row] > 0
            ]
            yield pa.record_batch(
                {
                    "fold": pa.repeat(fold, len(features)),
                    "feature": features,
                    "texts": np.bincount(matrix.column, minlength=len(features)),
                    "positive": np.bincount(positive_columns, minlength=len(features)),
                }
            )


def _select_features(train_df: DataFrame, folds: int, max_markers: int) -> pa.Table:
    """Select the top features by G-test per held-out fold; ``left_out == folds`` uses all data."""

    def sum_by_split(name: str) -> Column:
        counts = (
            when(col("fold") != n, col(name)).otherwise(0) for n in range(folds + 1)
        )
        return array(*map(F.sum, counts)).cast("array<double>").alias(name)

    totals = (
        train_df.withColumn("texts", lit(1))
        .select(sum_by_split("texts"), sum_by_split("positive"))
        .first()
    )
    counts_df = (
        train_df.mapInArrow(
            _count_features, "fold long, feature long, texts long, positive long"
        )
        .groupBy("feature")
        .agg(sum_by_split("texts"), sum_by_split("positive"))
        .filter(col("positive")[folds] > 1)
        .withColumn("left_out", explode(lit(list(range(folds + 1)))))
    )
    held_out = col("left_out")
    num_texts = col("texts")[held_out]
    num_positive = col("positive")[held_out]
    total_texts, total_positive = (
        lit(total).cast("array<double>")[held_out] for total in totals
    )
    g_statistic = 2 * (
        _log_likelihood(num_positive, num_texts)
        + _log_likelihood(total_positive - num_positive, total_texts - num_texts)
        - _log_likelihood(total_positive, total_texts)
    )
    significant_df = store(
        counts_df.filter(num_positive * total_texts > total_positive * num_texts)
        .select("left_out", "feature", g_statistic.alias("significance"))
        .filter(col("significance") > _SIGNIFICANCE_THRESHOLD)
    )
    ranked_df = significant_df.orderBy(desc("significance"), "feature")
    top_features = (
        ranked_df.filter(held_out == n).limit(max_markers) for n in range(folds + 1)
    )
    return union_by_name(top_features).toArrow()


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed success rate."""

    def x_log_x(x: Column) -> Column:
        return x * log(greatest(x, lit(1.0)))

    return x_log_x(successes) + x_log_x(trials - successes) - x_log_x(trials)
