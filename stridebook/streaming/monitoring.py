"""Monitor incoming records for weight entry errors and per-app volume and lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    struct,
    window,
)

from stridebook.functions.clock import timestamp_from_ms
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.operators.ranking import top_n_per_group
from stridebook.operators.running import with_running_aggregate
from stridebook.plans.quality.delivery import LATE_AFTER_MS, sync_lag
from stridebook.sinks.folders import job_folder
from stridebook.sinks.merging import AppendTable, MergeTable
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import SOURCE_APPS, SPANS, WEIGHINGS
from stridebook.streaming.runner import process_pending_batches

ALERT_PERCENT = 3
WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"

_ALERT_COLUMNS = {
    "athlete_id": "bigint",
    "row_id": "bigint",
    "weighed_at": "timestamp_ntz",
    "weight": "double",
    "previous_row_id": "bigint",
    "previous_weight": "double",
}
_COUNT_COLUMNS = ["record_count", "late_count", "undated_count"]
# Kept low: each state store partition writes files in every batch, and the window state is small.
_STATE_PARTITIONS = 4


def apply_weighings(
    alerts_table: MergeTable, history: DataFrame, batch_id: int
) -> None:
    """Re-evaluate alerts for this batch's weight records and the record directly after each."""
    order_cols = ["time", "row_id"]
    is_initial_load = alerts_table.is_new()
    if not is_initial_load:
        new_records = history.filter(col("load") == batch_id)
        earliest_new_times = new_records.groupBy("athlete_id").agg(
            F.min("time").alias("first_arrived")
        )
        history = skew_join(
            history, earliest_new_times, ["athlete_id"], spread_by="row_id"
        )
        is_older = col("time") < col("first_arrived")
        preceding_records = top_n_per_group(
            history.filter(is_older), ["athlete_id"], [*map(desc, order_cols)]
        )
        history = union_by_name([preceding_records, history.filter(~is_older)]).drop(
            "first_arrived"
        )

    weight_record = struct(*order_cols, "weight", "load")
    lagged_df = with_running_aggregate(
        history, "max", weight_record, keys=["athlete_id"], order=order_cols
    )
    candidates = lagged_df.filter(
        greatest("load", "preceding.load") == batch_id
    ).withColumns(
        {
            "weighed_at": timestamp_from_ms(col("time")),
            "previous_row_id": col("preceding.row_id"),
            "previous_weight": col("preceding.weight"),
        }
    )
    if not is_initial_load:
        candidates = materialize(candidates.select(*_ALERT_COLUMNS))
    previous_weight = col("previous_weight")
    alerts = candidates.filter(
        100 * F.abs(col("weight") - previous_weight) > ALERT_PERCENT * previous_weight
    )
    alerts_table.merge(batch_id, alerts, dropping=candidates)


def stream_weight_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Alert when a weight differs from the athlete's previous one by more than three percent.

    Maintains ``weighings`` and the active ``alerts``. A backdated record is ordered by event time
    and may add, update or retract the alert for the record after it.
    """
    output_dir = job_folder(spark, "stream_weight_alerts", output)
    weight_stream = (
        WEIGHINGS.stream(spark, data_dir, files_per_batch)
        .filter("time IS NOT NULL AND weight > 0")
        .select("athlete_id", "row_id", "time", "weight")
    )
    weights_table = AppendTable(
        spark, f"{output_dir}/weighings", dict(weight_stream.dtypes)
    )
    alerts_table = MergeTable(
        spark, f"{output_dir}/alerts", _ALERT_COLUMNS, ["athlete_id", "row_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weights_table.append(batch_id, batch_df)
        apply_weighings(alerts_table, weights_table.read(), batch_id)

    process_pending_batches(weight_stream, process_batch, output_dir)
    return alerts_table.read()


def window_counts(spans: DataFrame) -> DataFrame:
    """Count total, late and undated records per app and sliding window of ``last_modified_time``."""
    stored_at = timestamp_from_ms(col("last_modified_time"))
    return (
        spans.withColumn("stored_at", stored_at)
        .groupBy(window("stored_at", WINDOW_LENGTH, WINDOW_STEP), "app_info_id")
        .agg(
            count("*").alias("record_count"),
            count_if(sync_lag() > LATE_AFTER_MS).alias("late_count"),
            count_if(isnull(SPANS.local_time)).alias("undated_count"),
        )
        .select(
            col("window.start").alias("window_start"), "app_info_id", *_COUNT_COLUMNS
        )
    )


def stream_sync_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Monitor the volume and lateness of incoming distance records per app in sliding windows.

    The counts live in the state store, which grows by only four rows per app per day. Updated
    counts are upserted into ``windows``.
    """
    output_dir = job_folder(spark, "stream_sync_monitor", output)
    counts = window_counts(SPANS.stream(spark, data_dir, files_per_batch))
    counts = counts.withColumn("app_key", concat_ws("", "app_info_id"))
    merge_key = ["window_start", "app_key"]
    windows_table = MergeTable(
        spark, f"{output_dir}/windows", dict(counts.dtypes), merge_key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if windows_table.has(batch_id):
            # Spark commits state only when a batch is computed, so force evaluation on replay too.
            batch_df.write.format("noop").mode("append").save()
        windows_table.merge(batch_id, batch_df)

    process_pending_batches(
        counts,
        process_batch,
        output_dir,
        mode="update",
        state_partitions=_STATE_PARTITIONS,
    )
    enriched_df = windows_table.read().join(
        SOURCE_APPS.read(spark, data_dir), "app_info_id", "left"
    )
    return enriched_df.select(
        "window_start", "app_info_id", "app_name", *_COUNT_COLUMNS
    )
