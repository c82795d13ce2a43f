"""Backfill the full history of the training log in monthly partitions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebook.functions.clock import month_start
from stridebook.operators import activities, health
from stridebook.operators.log import join_unlimited_log
from stridebook.plans.log.health import health_daily_stats
from stridebook.session import run_concurrently
from stridebook.sinks.folders import job_folder, list_folder
from stridebook.sinks.tables import (
    is_write_complete,
    materialize_all,
    write_with_marker,
)
from stridebook.sources.tables import ACTIVITIES

_MONTH_COLUMN = "month_start"


def training_log_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    rebuild: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Backfill the log's full history by month, with no activity limit or cutoff.

    Each month is one partition of the ``log`` table and gets a completion marker once written.
    Reruns skip completed months, or overwrite them if ``rebuild`` is set. Months outside the range
    are never modified. Returns the full stored table.
    """
    path = f"{job_folder(spark, 'training_log_backfill', output)}/log"
    start = (first_month or date.min).replace(day=1).isoformat()
    end = (last_month or date.max).isoformat()
    existing = [month for month in _stored_months(spark, path) if start <= month <= end]
    completed = (
        []
        if rebuild
        else [
            m
            for m in existing
            if is_write_complete(spark, f"{path}/{_MONTH_COLUMN}={m}")
        ]
    )

    def filter_pending(df: DataFrame, date_column: str) -> DataFrame:
        month_str = col(_MONTH_COLUMN).cast("string")
        with_month = df.withColumn(_MONTH_COLUMN, month_start(date_column))
        return with_month.filter(
            month_str.between(start, end) & ~month_str.isin(completed)
        )

    # Rolling sums can look back arbitrarily far, so aggregate the raw tables once, not per month.
    stats = health.summary(health_daily_stats(spark, data_dir))
    runs = activities.with_metrics(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    )
    stats, runs = materialize_all(
        filter_pending(stats, "local_date"),
        filter_pending(runs, "date"),
        partition_by=_MONTH_COLUMN,
    )

    def write_month(month: str) -> None:
        join_inputs = (
            df.filter(col(_MONTH_COLUMN) == month).drop(_MONTH_COLUMN)
            for df in (stats, runs)
        )
        write_with_marker(
            join_unlimited_log(*join_inputs), f"{path}/{_MONTH_COLUMN}={month}"
        )

    months_with_data = (
        stats[[_MONTH_COLUMN]].union(runs[[_MONTH_COLUMN]]).distinct().collect()
    )
    pending_months = {
        *(month.isoformat() for (month,) in months_with_data),
        *existing,
    } - set(completed)
    run_concurrently(
        spark, [partial(write_month, month) for month in sorted(pending_months)]
    )

    schema_template = join_unlimited_log(stats, runs).withColumn(
        _MONTH_COLUMN, month_start("date")
    )
    if not _stored_months(spark, path):
        return schema_template.limit(0)
    return spark.read.schema(schema_template.schema).parquet(path)


def _stored_months(spark: SparkSession, path: str) -> list[str]:
    prefix = f"{_MONTH_COLUMN}="
    return [
        name.removeprefix(prefix)
        for name in list_folder(spark, path)
        if name.startswith(prefix)
    ]
