"""Jobs that run the corpus operators on full input tables to produce per-document reports.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from stridebook.llm.batches import elements
from stridebook.llm.decontamination import decontaminate
from stridebook.llm.jaccard_join import cluster_similar_docs
from stridebook.llm.language_id import identify_languages
from stridebook.llm.language_model import train_language_model
from stridebook.llm.license_templates import FAMILY_PHRASES, TEMPLATES
from stridebook.llm.licenses import scan_licenses
from stridebook.llm.packing import encode_and_split, pack_pieces
from stridebook.llm.repeats import remove_repeats
from stridebook.llm.token_store import read_token_store, write_token_store
from stridebook.llm.tokens import Encoder, checksums
from stridebook.llm.toxicity import (
    CATEGORY_SEEDS,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
    with_categories,
)
from stridebook.sinks.folders import ScratchFolder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model).drop(
        "probabilities"
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, *, max_labels: int = 30_000
) -> ToxicityModel:
    """Train a classifier chain (categories, then ``toxic``) on up to ``max_labels`` examples."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(max_labels)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled_docs = docs.join(broadcast(sampled_labels), "doc_id")
    return train_toxicity(
        with_categories(labelled_docs),
        [*CATEGORY_SEEDS, "toxic"],
        max_examples=max_labels,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).drop("text")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and return a manifest with per-document checksums.

    If ``output`` is omitted, the store is temporary and lasts until the application ends.
    """
    path = output or ScratchFolder(spark).location
    write_token_store(read_table(spark, data_dir, "documents"), path, Encoder())

    @arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(checksums(*elements(ids)))

    stored_docs = read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and its license family (``base``) match positions."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    family_ids = [TEMPLATES.index(phrase) for phrase in FAMILY_PHRASES]
    scanned_docs = scan_licenses(read_table(spark, data_dir, "documents"))
    family_matches = F.filter("matches", lambda match: match.template.isin(family_ids))
    return scanned_docs.withColumn("base", family_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a hash of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2(coalesce("kept", lit(b"")), 256).alias("kept_sha256"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed training sequence."""
    return pack_pieces(
        encode_and_split(read_table(spark, data_dir, "documents"), Encoder()).drop(
            "ids"
        )
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_similar_docs(docs, shingle_words=3, threshold=0.9)
