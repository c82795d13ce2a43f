"""The training log: each athlete's daily health statistics joined with their runs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from stridebook.defaults import (
    AS_OF,
    LOG_ACTIVITIES,
    LOG_SINCE,
    RECENT_LOG_ACTIVITIES,
    REPORT_ROWS,
)
from stridebook.functions.units import health_miles, minutes, to_pounds, run_miles
from stridebook.operators import activities, health
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.frames import semi_join, union_by_name
from stridebook.operators.log import LOG_DAY_KEY, format_for_export, join_log, last_rows
from stridebook.sinks.folders import job_folder, write_note
from stridebook.sinks.reports import write_csv, write_report
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources.tables import ACTIVITIES, SPANS, WEIGHINGS

logger = logging.getLogger(__name__)

LOG_INPUTS = (WEIGHINGS, SPANS, ACTIVITIES)


def build_log_from_records(
    weight_records: DataFrame,
    spans: DataFrame,
    raw_activities: DataFrame,
    as_of: date,
    limit: int = LOG_ACTIVITIES,
    since: date | None = None,
    athletes: DataFrame | None = None,
) -> DataFrame:
    """Build the log from health records and raw activities, optionally filtered to ``athletes``."""
    daily_health = health.health_days(weight_records, spans)
    runs = activities.recent_runs(
        activities.get_latest_activities(raw_activities), as_of, limit
    )
    if athletes is not None:
        daily_health = semi_join(daily_health, athletes)
        runs = semi_join(runs, athletes)
    return join_log(health.daily_stats(daily_health), runs, since)


def build_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date | None = None,
    athletes: DataFrame | None = None,
) -> DataFrame:
    """Build the log from ``data_dir`` as a lazy plan; nothing is written."""
    inputs = (table.read(spark, data_dir) for table in LOG_INPUTS)
    return build_log_from_records(*inputs, as_of, limit, since, athletes)


def training_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date = LOG_SINCE,
    output: str | None = None,
) -> DataFrame:
    """Rebuild each athlete's log of daily weight, distance and runs since the cutoff.

    Overwrites the entire ``log`` table. Runs on the same day each repeat that day's health values,
    so use ``daily_training_totals`` for aggregation.
    """
    output_dir = job_folder(spark, "training_log", output)
    return write_table(
        build_log(spark, data_dir, as_of, limit, since), f"{output_dir}/log"
    )


def recent_training_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    rows: int = REPORT_ROWS,
    limit: int = RECENT_LOG_ACTIVITIES,
    output: str | None = None,
) -> DataFrame:
    """Return the latest rows of each athlete's log, with no cutoff date.

    Writes ``log`` and a ``report`` with one decimal place.
    """
    output_dir = job_folder(spark, "recent_training_log", output)
    latest = last_rows(build_log(spark, data_dir, as_of, limit), rows)
    stored = write_table(latest, f"{output_dir}/log")
    write_report(stored, f"{output_dir}/report", RUN_KEY)
    return stored


def export_log(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with the log as CSV and return the written rows.

    The row count is logged and saved alongside the files as ``_ROWS_WRITTEN``.
    """
    stored = write_csv(format_for_export(log), path)
    row_count = stored.count()
    write_note(log.sparkSession, f"{path}/_ROWS_WRITTEN", row_count)
    logger.info("wrote %d log rows to %s", row_count, path)
    return stored


def log_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date = LOG_SINCE,
    output: str | None = None,
) -> DataFrame:
    """Export the full log as CSV, then overwrite that export with the log since the cutoff.

    Returns the final contents of the ``export`` directory; no rows from the first write remain.
    """
    path = f"{job_folder(spark, 'log_overwrite', output)}/export"
    full_log = materialize(build_log(spark, data_dir, as_of, limit))
    export_log(full_log, path)
    return export_log(full_log.filter(col("date") >= since), path)


def aggregate_daily_totals(
    weight_records: DataFrame, spans: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per athlete and date with a health record or run, in a single aggregation."""
    readings = health.union_readings(weight_records, spans).withColumnsRenamed(
        {"local_date": "date", "distance": "span_distance"}
    )
    return (
        union_by_name([readings, runs.select(*RUN_KEY, "distance", "moving_time")])
        .filter("date IS NOT NULL")
        .groupBy(*LOG_DAY_KEY)
        .agg(
            to_pounds(avg("weight")).alias("weight_lbs"),
            health_miles(F.sum("span_distance")).alias("distance_miles_hc"),
            count("activity_id").alias("run_count"),
            F.sum(run_miles(col("distance"))).alias("distance_miles_strava"),
            F.sum(minutes(col("moving_time"))).alias("moving_time_minutes"),
            activities.overall_pace().alias("minutes_per_mile"),
        )
    )


def daily_training_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log with one row per athlete and day that can be summed without double counting."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return aggregate_daily_totals(
        WEIGHINGS.read(spark, data_dir), SPANS.read(spark, data_dir), runs
    )
