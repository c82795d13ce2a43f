"""Completeness checks for the log: runs excluded by the activity limit and late-arriving data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stridebook.defaults import AS_OF, LOG_ACTIVITIES, LOG_SINCE
from stridebook.functions.clock import to_midnight, to_midnight_ms
from stridebook.functions.units import run_miles
from stridebook.functions.values import sum_or_zero
from stridebook.operators import activities
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.differences import diff_by_key
from stridebook.operators.log import LOG_METRICS
from stridebook.operators.ranking import validate_count
from stridebook.operators.running import with_row_number
from stridebook.plans.log.training import LOG_INPUTS, build_log_from_records
from stridebook.sources.tables import ACTIVITIES


def runs_beyond_limit(
    latest_activities: DataFrame, as_of: date, limit: int, since: date
) -> DataFrame:
    """Return runs excluded from the log solely by ``limit``, with their ``recency`` rank."""
    validate_count(limit)
    started = activities.filter_started_by(latest_activities, as_of).select(
        "athlete_id",
        "activity_id",
        "start_date",
        "start_date_local",
        "is_run",
        "distance",
    )
    ranked = with_row_number(
        started, "recency", keys=["athlete_id"], order=activities.latest_first()
    )
    return activities.filter_runs(ranked).filter(
        (col("recency") > limit) & (col("date") >= since)
    )


def activity_limit_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date = LOG_SINCE,
) -> DataFrame:
    """Report each athlete's runs dropped by the activity limit, and the limit needed to keep all.

    The log still has health metrics for the affected days, so they look like rest days.
    """
    latest_activities = activities.get_latest_activities(
        ACTIVITIES.read(spark, data_dir)
    )
    return (
        runs_beyond_limit(latest_activities, as_of, limit, since)
        .groupBy("athlete_id")
        .agg(
            count("*").alias("lost_runs"),
            sum_or_zero(run_miles(col("distance"))).alias("lost_miles"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("recency").alias("limit_needed"),
        )
    )


def training_log_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date = LOG_SINCE,
) -> DataFrame:
    """Return log rows that late-arriving records and updates have changed since ``as_of``.

    Diffs the log built from data received by the end of ``as_of`` against the log built from all
    data, for dates up to ``as_of``. A record with a null ``last_modified_time`` counts as received.
    """
    weighings, spans, fetched = (table.read(spark, data_dir) for table in LOG_INPUTS)
    next_day = as_of + timedelta(days=1)
    stored_at = col("last_modified_time")
    was_stored = stored_at.isNull() | (stored_at < to_midnight_ms(next_day))
    was_fetched = col("fetched_at") < to_midnight(next_day)

    def build_log(*inputs: DataFrame) -> DataFrame:
        return build_log_from_records(*inputs, as_of, limit, since).filter(
            col("date") <= as_of
        )

    snapshot = build_log(
        weighings.filter(was_stored),
        spans.filter(was_stored),
        fetched.filter(was_fetched),
    )
    return diff_by_key(
        snapshot, build_log(weighings, spans, fetched), RUN_KEY, LOG_METRICS
    )
