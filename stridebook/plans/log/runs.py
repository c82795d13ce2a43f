"""Lists and reports of activities and runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stridebook.defaults import AS_OF, RECENT_LOG_ACTIVITIES, RUN_LOG_ACTIVITIES
from stridebook.operators import activities
from stridebook.operators.activities import RUN_KEY, RUN_METRICS
from stridebook.sinks.folders import job_folder
from stridebook.sinks.reports import format_for_display, write_report
from stridebook.sinks.tables import write_table
from stridebook.sources.tables import ACTIVITIES


def latest_activities(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = RECENT_LOG_ACTIVITIES,
) -> DataFrame:
    """Return each athlete's most recent activities of any type, like an API fetch with a limit."""
    latest = activities.latest(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir)), as_of, limit
    )
    return latest.select(
        "athlete_id",
        "recency",
        "activity_id",
        "start_date",
        "type",
        "distance",
        "moving_time",
    )


def run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = RUN_LOG_ACTIVITIES,
    output: str | None = None,
) -> DataFrame:
    """Compute distance, moving time and pace for the runs among each athlete's latest activities.

    Writes ``runs`` and a ``report`` with one decimal place.
    """
    output_dir = job_folder(spark, "run_log", output)
    deduplicated = activities.get_latest_activities(ACTIVITIES.read(spark, data_dir))
    stored = write_table(
        activities.recent_runs(deduplicated, as_of, limit), f"{output_dir}/runs"
    )
    write_report(stored, f"{output_dir}/report", RUN_KEY)
    return stored


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with miles, minutes and pace as strings with one decimal place."""
    runs = activities.with_metrics(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    )
    return format_for_display(runs).select(
        "athlete_id", "activity_id", "date", *RUN_METRICS
    )
