"""Run a streaming query until all available input is processed."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from stridebook.session import setting
from stridebook.sinks.folders import scratch_scope

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def process_pending_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its batch id.

    After an interruption, Spark replays the last batch with the same id. The tables in
    ``stridebook.sinks.merging`` are idempotent per batch id, which gives exactly-once semantics.
    A batch's scratch tables are released when it ends.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .outputMode(mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    # A query copies the session config on start, so the override can be reverted right after.
    spark = stream.sparkSession
    with (
        setting(spark, _SHUFFLE_PARTITIONS_CONF, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
