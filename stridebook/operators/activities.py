"""Deduplicate fetched activities, filter them to runs and compute run metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    least,
    lit,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from stridebook.functions.clock import SECOND_US, to_epoch_us, to_midnight, week_start
from stridebook.functions.units import minutes, pace, run_miles
from stridebook.operators.ranking import top_n_per_group

RUN = "Run"
RUN_KEY = ["athlete_id", "date", "activity_id"]
RUN_METRICS = ["distance_miles", "moving_time_minutes", "minutes_per_mile"]
ATHLETE_WEEK_KEY = ["athlete_id", "week_start"]

# Workout type codes from the activity service; 0 is a regular run.
WORKOUT_TYPES = {"race": 1, "long_run": 2, "hard_session": 3}

# Speed (m/s) above which a run is assumed to be a ride or a faulty GPS track.
MAX_RUN_SPEED = 6

# Cap on activity end times to prevent overflow; far beyond any valid date.
_MAX_TIMESTAMP_US = 2**62


def is_run() -> Column:
    """Check whether the type is exactly 'Run' (case- and whitespace-sensitive)."""
    return col("type") == RUN


def is_race() -> Column:
    """Check whether the athlete marked a run as a race."""
    return col("workout_type") == WORKOUT_TYPES["race"]


def is_timed() -> Column:
    """Check whether an activity has a positive distance and moving time, and so a valid pace."""
    return (col("distance") > 0) & (col("moving_time") > 0)


def is_plausible() -> Column:
    """Check whether an activity is timed and does not exceed ``MAX_RUN_SPEED``."""
    return is_timed() & (col("distance") <= col("moving_time") * float(MAX_RUN_SPEED))


def get_latest_activities(raw_activities: DataFrame) -> DataFrame:
    """Deduplicate activities, keeping the latest fetch of each, and add an ``is_run`` flag.

    Rows with the same activity and fetch time are exact duplicates, so each column can be
    aggregated independently. Spark can then prune unused columns and use hash instead of sort
    aggregation unless a string column is selected, which is why the type is also kept as a flag.
    """
    flagged = raw_activities.withColumn("is_run", is_run())
    value_cols = [name for name in flagged.columns if name != "activity_id"]
    return flagged.groupBy("activity_id").agg(
        *(expr(f"max_by(`{name}`, fetched_at) AS `{name}`") for name in value_cols)
    )


def filter_started_by(activities: DataFrame, as_of: date) -> DataFrame:
    """Return the activities that started on or before ``as_of`` in UTC."""
    return activities.filter(col("start_date") < to_midnight(as_of + timedelta(days=1)))


def latest_first() -> list[Column]:
    """Return the activity service's sort order: start time, then id, both descending."""
    return [desc("start_date"), desc("activity_id")]


def latest(activities: DataFrame, as_of: date, limit: int) -> DataFrame:
    """Return each athlete's latest activities of any type, with a 1-based ``recency`` rank."""
    return top_n_per_group(
        filter_started_by(activities, as_of),
        ["athlete_id"],
        latest_first(),
        limit,
        "recency",
    )


def filter_runs(activities: DataFrame) -> DataFrame:
    """Filter to runs with a non-null local start time, and add its date as ``date``."""
    run_condition = col("is_run") if "is_run" in activities.columns else is_run()
    local_start = col("start_date_local")
    runs = activities.filter(run_condition & local_start.isNotNull())
    return runs.withColumn("date", local_start.cast("date"))


def get_latest_runs(raw_activities: DataFrame) -> DataFrame:
    """Deduplicate activities to their latest fetch and keep the runs with a local start time."""
    return filter_runs(get_latest_activities(raw_activities))


def with_metrics(runs: DataFrame) -> DataFrame:
    """Return each run's key, distance in miles, moving time in minutes and pace."""
    metres = col("distance")
    seconds = col("moving_time")
    return runs.select(
        *RUN_KEY,
        run_miles(metres).alias("distance_miles"),
        minutes(seconds).alias("moving_time_minutes"),
        pace(seconds, metres).alias("minutes_per_mile"),
    )


def recent_runs(activities: DataFrame, as_of: date, limit: int) -> DataFrame:
    """Return run metrics for the latest activities. ``limit`` applies before filtering to runs."""
    return with_metrics(filter_runs(latest(activities, as_of, limit)))


def overall_pace() -> Column:
    """Aggregate a group's timed runs into total minutes divided by total miles."""
    seconds, metres = (
        when(is_timed(), col(name)) for name in ("moving_time", "distance")
    )
    return try_divide(F.sum(minutes(seconds)), F.sum(run_miles(metres)))


def weekly_miles(runs: DataFrame) -> DataFrame:
    """Sum ``metres`` and ``miles`` per athlete and week over runs with a positive distance."""
    return (
        runs.filter("distance > 0")
        .groupBy("athlete_id", week_start("date").alias("week_start"))
        .agg(F.sum("distance").alias("metres"))
        .withColumn("miles", run_miles(col("metres")))
    )


def with_period(activities: DataFrame) -> DataFrame:
    """Keep activities with a valid interval and add ``start`` and ``end`` in epoch microseconds."""
    duration_us = try_multiply("elapsed_time", lit(SECOND_US))
    return (
        activities.filter("start_date IS NOT NULL AND elapsed_time > 0")
        .withColumn("start", to_epoch_us(col("start_date")))
        .withColumn("end", least(try_add("start", duration_us), lit(_MAX_TIMESTAMP_US)))
    )
