"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages except the last preserve their input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, length, row_number, struct, when, xxhash64

from stridebook.functions.values import named
from stridebook.llm.decontamination import decontaminate
from stridebook.llm.distributing import eager_shuffle_cleanup, retrying_stalls
from stridebook.llm.jaccard_join import cluster_similar_docs
from stridebook.llm.jobs import train_toxicity_model, read_table
from stridebook.llm.packing import encode_and_split, pack_pieces
from stridebook.llm.repeats import decode_kept_text, remove_repeats
from stridebook.llm.tokens import ENCODER_CHUNK_BYTES, Encoder
from stridebook.llm.toxicity import score_toxicity
from stridebook.sinks.folders import ScratchFolder, scratch_scope
from stridebook.sinks.tables import is_write_complete, write_with_marker

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _nest_metadata(docs), train_toxicity_model(spark, data_dir)
    )
    return _unnest_metadata(scored_df.filter("NOT is_toxic"), docs, changed="false")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are clustered at 80% Jaccard similarity over five-word shingles. Texts without words
    and rows without an id are not clustered and are kept. Rows are also deduplicated on (id, text).
    """
    clusters_df = cluster_similar_docs(docs, shingle_words=5, threshold=0.8)
    duplicates_df = clusters_df.filter("doc_id != component_id").select("doc_id")
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    deduped_df = _nest_metadata(docs).join(duplicates_df, "doc_id", "anti")
    deduped_df = deduped_df.withColumn("copy", row_number().over(dedup_window)).filter(
        "copy = 1"
    )
    return _unnest_metadata(deduped_df, docs, changed="false")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document.

    Documents that lose all their text are dropped. Texts without duplicate substrings, including
    null and empty ones, are unchanged.
    """
    cleaned_df = remove_repeats(_nest_metadata(docs)).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    return _unnest_metadata(decode_kept_text(cleaned_df), docs, changed="n_removed > 0")


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Texts without a benchmark match, including null and empty ones, are unchanged.
    """
    cleaned_df = decontaminate(
        _nest_metadata(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unnest_metadata(
        cleaned_df.filter("NOT contaminated"), docs, changed="n_hit > 0"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a training sequence.

    A null or empty text yields one piece containing only the end-of-sequence (EOS) token.
    """
    with retrying_stalls(spark, ENCODER_CHUNK_BYTES):
        return pack_pieces(encode_and_split(docs, Encoder()))


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Run the named stages on ``documents``, checkpointing each to Parquet for the next to read.

    If ``output`` is set, the tables are kept in that directory and a rerun resumes after the last
    completed stage. Otherwise they are kept until the application ends.
    """
    output_dir = output or ScratchFolder(spark).location
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        table_path = f"{output_dir}/{name}"
        if not is_write_complete(spark, table_path):
            with scratch_scope(), eager_shuffle_cleanup(spark):
                write_with_marker(stage(spark, docs, data_dir), table_path)
        docs = spark.read.parquet(table_path)
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the metadata in a struct to avoid name collisions."""
    metadata_cols = [named(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("rest"))


def _unnest_metadata(rows: DataFrame, docs: DataFrame, changed: str) -> DataFrame:
    """Restore the columns of ``docs``, recomputing ``n_chars`` where the text has changed."""
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(expr(changed), text_length).otherwise(
            columns["n_chars"]
        )
    return rows.select(*(value.alias(name) for name, value in columns.items()))
