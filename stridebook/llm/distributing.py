"""Utilities for distributing rows and models to tasks and materializing their results."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from stridebook.llm.batches import split_batches, elements, to_list_array, run_offsets
from stridebook.session import setting
from stridebook.sinks.tables import materialize

BLOCK_BYTES = 8 << 20
# Smaller tasks write small files, so only go below the target size to use otherwise idle cores.
_TASK_BYTES = 48 << 20
_SMALLEST_TASK_BYTES = 256 << 10
# A worker takes at most a few seconds to process ``BLOCK_BYTES``.
_STALL_SECONDS = 60


class CachedBroadcast:
    """A bounded-size object, broadcast once per executor and unpickled once per Python worker."""

    def __init__(self, spark: SparkSession, value: Any):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> Any:
        """Return the worker-local copy, which is cached across tasks."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["packed"])
        return cache["value"]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context that deletes shuffle files after each action, not at garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def arrow_batch_limit(spark: SparkSession, size: int) -> AbstractContextManager:
    """Return a context that limits Arrow batches sent to Python to about ``size`` bytes.

    A task holds several off-heap copies of each batch, and Spark's default limit is 64 MB.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


@contextmanager
def retrying_stalls(spark: SparkSession, block_bytes: int) -> Iterator[None]:
    """Fail tasks whose Python worker exceeds an idle timeout. Intended for block-wise stages.

    Spark then retries the task, subject to ``spark.task.maxFailures``. By default it would wait
    indefinitely, so one stalled task among thousands would block the whole job. A session whose
    input comes from slower Python code can configure its own timeout.
    """
    timeout_key = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
    configured = spark.conf.get(timeout_key)
    default = _STALL_SECONDS * math.ceil(block_bytes / BLOCK_BYTES)
    with (
        setting(
            spark,
            timeout_key,
            default if configured in ("0", "0s", "0ms") else configured,
        ),
        setting(spark, "spark.sql.execution.pyspark.udf.killOnIdleTimeout", "true"),
    ):
        yield


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up the upstream shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def with_batch_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    columns: str,
    *,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` by applying ``compute`` to each batch. Requires a ``text`` column.

    As with ``withColumn``, a new column replaces an existing one of the same name.
    """
    new_schema = StructType.fromDDL(columns)
    output_names = [*rows.drop(*new_schema.names, *without).columns, *new_schema.names]
    # Spark cannot pass a column with a dot in its name to Python.
    rows = rows.toDF(
        *(
            name if name.isidentifier() else f"_odd{i}"
            for i, name in enumerate(rows.columns)
        )
    )
    base_schema = rows.drop(*new_schema.names, *without).schema

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = [*(batch[name] for name in base_schema.names), *compute(batch)]
            yield pa.record_batch(values, names=base_schema.names + new_schema.names)

    return rows.mapInArrow(
        add_columns, StructType(base_schema.fields + new_schema.fields)
    ).toDF(*output_names)


def total_text_bytes(rows: DataFrame) -> int:
    """Return the total ``text`` size in bytes plus a small per-row overhead (at least 1)."""
    return rows.select(F.sum(zeroifnull(octet_length("text")) + 16)).first()[0] or 1


def task_count(spark: SparkSession, total_bytes: int) -> int:
    """Choose a task count for the input size: full waves, capped at the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * math.ceil(total_bytes / _TASK_BYTES / cores),
        math.ceil(total_bytes / _SMALLEST_TASK_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


class HashBlocks:
    """Rows with a ``text`` column, hash-partitioned into numbered blocks that each fit one task.

    Blocks exchange data through ``pack_messages``, which is far cheaper than shuffling one row
    per hash. A row's block depends only on its ``key_columns``, so a retried task sees the same
    block.
    """

    def __init__(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        block_bytes: int = BLOCK_BYTES,
    ):
        total_bytes = total_text_bytes(rows)
        self._tasks = task_count(rows.sparkSession, total_bytes)
        self.count = self._tasks * math.ceil(total_bytes / block_bytes / self._tasks)
        block_id = pmod(xxhash64(*key_columns), lit(self.count)).cast("int")
        self.rows = self.deliver(rows.withColumn("block", block_id))

    def deliver(self, rows: DataFrame) -> GroupedData:
        """Repartition and group rows by ``block``, with the same number of blocks per task."""
        return rows.repartitionById(self._tasks, "block").groupBy("block")


def pack_messages(
    block: pa.Table, target_blocks: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack entries, pre-sorted by ``target_blocks``, into one row of lists per target block."""
    offsets = run_offsets(target_blocks)
    receivers = target_blocks[offsets[:-1]].astype(np.int32)
    header = {
        "block": receivers,
        "sender": np.full_like(receivers, block["block"][0].as_py()),
    }
    return pa.table(
        header
        | {name: to_list_array(values, offsets) for name, values in fields.items()}
    )


def unpack_messages(messages: pa.Table) -> dict[str, np.ndarray]:
    """Flatten messages into one array per field, including ``sender``, ordered by sender."""
    messages, fields = messages.sort_by("sender"), {}
    for name in messages.drop_columns(["block", "sender"]).column_names:
        fields[name], offsets = elements(messages[name])
    return fields | {
        "sender": np.repeat(messages["sender"].to_numpy(), np.diff(offsets))
    }
