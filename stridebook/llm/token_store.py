"""Store token ids in Parquet list columns that support selective reads.

A store has two tables. ``tokens`` has one row per document, range-partitioned into shards by
``doc_id``. It uses fixed-size row groups and small pages, so readers can use row-group statistics
and page indexes to skip to the requested documents or token positions. ``shards`` has one row per
shard with its global token offset. Offsets in ``tokens`` are relative to the start of their shard,
so each text is encoded and written only once.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from stridebook.llm.batches import split_batches, to_list_array
from stridebook.llm.distributing import (
    CachedBroadcast,
    arrow_batch_limit,
    retrying_stalls,
)
from stridebook.llm.tokens import ENCODER_CHUNK_BYTES, Encoder

_TOKENS_SCHEMA = (
    "shard int, doc_id bigint, shard_start bigint, shard_stop bigint, ids array<int>"
)
# Parquet writer options that select the encoding of the token ids.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.writer.version": "v2"},
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    encoding: Literal["dictionary", "delta"] = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_rows: int = 64,
) -> None:
    """Tokenize the full ``text`` of every row and write a new store at ``path``.

    A null or empty text yields only the EOS token. Rows with duplicate ``doc_id`` values are all
    stored, ordered by text, and a null ``doc_id`` sorts first. Other columns are ignored. Empty
    input produces an empty store. Raises an error if the store already exists.
    """
    spark = docs.sparkSession
    broadcast_encoder = CachedBroadcast(spark, encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in split_batches(batches, ENCODER_CHUNK_BYTES):
            ids, offsets = broadcast_encoder.get().encode(chunk["text"])
            yield pa.record_batch(
                {
                    "shard": chunk["shard"],
                    "doc_id": chunk["doc_id"],
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_stop": tokens_written + offsets[1:],
                    "ids": to_list_array(ids.astype(np.int32, copy=False), offsets),
                }
            )
            tokens_written += len(ids)

    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": "false",
        **_ENCODINGS[encoding],
    }
    tokens_df = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_shard, _TOKENS_SCHEMA)
    )
    with arrow_batch_limit(spark, ENCODER_CHUNK_BYTES), retrying_stalls(
        spark, ENCODER_CHUNK_BYTES
    ):
        tokens_df.write.options(**parquet_options).parquet(f"{path}/tokens")
    _summarise_shards(_read_tokens(spark, path)).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filtering on ``doc_id`` skips row groups and pages. Pruning ``ids`` avoids reading any tokens.
    """
    return _with_positions(
        _read_tokens(spark, path), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions ``[start, stop)``, as one slice per overlapping document."""
    shards_df = spark.read.parquet(f"{path}/shards").filter(
        greatest("before", lit(start)) < least(expr("before + n_tokens"), lit(stop))
    )
    shard_position = struct("shard", "before")
    first, last = shards_df.select(F.min(shard_position), F.max(shard_position)).first()
    in_range = lit(False)
    if first:
        shard = col("shard")
        in_range = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("shard_stop") > start - first.before))
            & ((shard < last.shard) | (col("shard_start") < stop - last.before))
        )
    begin = greatest("start", lit(start))
    size = least(col("start") + col("n_tokens"), lit(stop)) - begin
    return _with_positions(
        _read_tokens(spark, path).filter(in_range), shards_df
    ).select(
        "doc_id",
        begin.alias("start"),
        size.alias("n_tokens"),
        F.slice("ids", (begin - col("start") + 1).cast("int"), size.cast("int")).alias(
            "ids"
        ),
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _summarise_shards(tokens_df: DataFrame) -> DataFrame:
    """Aggregate by shard. The unpartitioned window gets at most one row per shuffle partition."""
    shards_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.max("shard_stop").alias("n_tokens"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards_df.withColumn("before", running_total - col("n_tokens"))


def _with_positions(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    return tokens_df.join(shards_df.select("shard", "before"), "shard").select(
        "doc_id",
        (col("before") + col("shard_start")).alias("start"),
        (col("shard_stop") - col("shard_start")).alias("n_tokens"),
        "ids",
    )
