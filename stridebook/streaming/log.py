"""Incrementally update daily statistics and the training log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebook.defaults import LOG_SINCE
from stridebook.operators import activities, health
from stridebook.operators.frames import semi_join, union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.log import LOG_DAY_KEY, LOG_METRICS, join_unlimited_log
from stridebook.plans.ingest.incremental import (
    STORED_FIELDS,
    activity_table,
    apply_fetches,
)
from stridebook.plans.log.refresh import STATISTICS, apply_readings, stats_table
from stridebook.session import run_concurrently
from stridebook.sinks.folders import job_folder
from stridebook.sinks.merging import MergeTable
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES, SPANS, WEIGHINGS
from stridebook.streaming.runner import process_pending_batches

_LOG_COLUMNS = {
    "athlete_id": "bigint",
    "date": "date",
    "activity_id": "bigint",
    **dict.fromkeys(LOG_METRICS, "double"),
}


def _reading_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return health.union_readings(
        WEIGHINGS.stream(spark, data_dir, files_per_batch),
        SPANS.stream(spark, data_dir, files_per_batch),
    )


def stream_health_daily_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update daily weight, distance and rolling totals, including late records.

    Returns the ``stats`` table, whose rows match the output of ``health_daily_stats``.
    """
    output_dir = job_folder(spark, "stream_health_daily_stats", output)
    stats = stats_table(spark, f"{output_dir}/stats")
    readings = _reading_stream(spark, data_dir, files_per_batch)
    process_pending_batches(
        readings,
        lambda batch_df, batch_id: apply_readings(stats, batch_df, batch_id),
        output_dir,
    )
    return stats.read().select(*HEALTH_DAY_KEY, *STATISTICS)


def restate_log(
    log_table: MergeTable,
    stats: MergeTable,
    current_activities: MergeTable,
    batch_id: int,
    since: date,
) -> None:
    """Recompute the log for the days whose statistics or activities changed in this batch."""
    if log_table.has(batch_id):
        return
    health_days = stats.read()
    runs = activities.filter_runs(current_activities.read())
    affected_days = None
    if not log_table.is_new():
        changed_dfs = [
            stats.last_rows().withColumnRenamed("local_date", "date"),
            activities.filter_runs(current_activities.last_rows()),
            # An edit can remove a run from its currently logged date, so recompute that date too.
            semi_join(
                log_table.read(), current_activities.last_rows().select("activity_id")
            ),
        ]
        affected_days = union_by_name(df.select(*LOG_DAY_KEY) for df in changed_dfs)
        affected_days = materialize(
            affected_days.filter(col("date") >= since).distinct()
        )
        health_days = stats.read(among=affected_days.toDF(*HEALTH_DAY_KEY))
        runs = semi_join(runs, affected_days)
    log_df = join_unlimited_log(health_days, activities.with_metrics(runs), since)
    log_table.merge(batch_id, log_df, dropping=affected_days)


def stream_training_log(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LOG_SINCE,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the joined training log as weight records, spans and activities arrive.

    Maintains ``stats``, ``activities`` and the ``log`` derived from them. There is no activity limit.
    """
    output_dir = job_folder(spark, "stream_training_log", output)
    stats = stats_table(spark, f"{output_dir}/stats")
    current_activities = activity_table(spark, f"{output_dir}/activities")
    log_table = MergeTable(spark, f"{output_dir}/log", _LOG_COLUMNS, LOG_DAY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_tasks = [
            lambda: apply_readings(
                stats, batch_df.filter("activity_id IS NULL"), batch_id
            ),
            lambda: apply_fetches(
                current_activities, batch_df.filter("activity_id IS NOT NULL"), batch_id
            ),
        ]
        run_concurrently(spark, merge_tasks)
        restate_log(log_table, stats, current_activities, batch_id, since)

    activity_stream = ACTIVITIES.stream(spark, data_dir, files_per_batch).select(
        *STORED_FIELDS
    )
    process_pending_batches(
        union_by_name(
            [_reading_stream(spark, data_dir, files_per_batch), activity_stream]
        ),
        process_batch,
        output_dir,
    )
    return log_table.read()
