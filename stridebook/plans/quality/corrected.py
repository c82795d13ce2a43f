"""Build the training log with data quality corrections applied."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stridebook.defaults import LOG_SINCE
from stridebook.operators import activities, health
from stridebook.operators.frames import anti_join, semi_join, union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.log import join_unlimited_log
from stridebook.plans.quality.duplicates import find_duplicate_groups
from stridebook.plans.quality.outliers import find_outliers
from stridebook.plans.quality.spans import (
    resolve_overlaps,
    find_unresolvable_spans,
    deduplicate_spans,
)
from stridebook.session import run_concurrently
from stridebook.sinks.tables import materialize, materialize_all
from stridebook.sources.tables import ACTIVITIES, SOURCE_APPS, SPANS, WEIGHINGS


def corrected_days(
    weighings: DataFrame, spans: DataFrame, apps: DataFrame
) -> DataFrame:
    """Aggregate daily health metrics, dropping invalid or outlier weights and resolving overlaps.

    Spans whose overlaps cannot be resolved are deduplicated, then counted as in the standard log.
    """
    outliers, resolved = run_concurrently(
        spans.sparkSession,
        [
            lambda: materialize(
                find_outliers(weighings).select("athlete_id", "row_id")
            ),
            lambda: materialize(resolve_overlaps(spans, apps)),
        ],
    )
    valid_weighings = anti_join(
        weighings.filter("weight IS NULL OR weight > 0"), outliers
    )
    readings = [
        health.union_readings(
            valid_weighings, deduplicate_spans(find_unresolvable_spans(spans))
        ),
        resolved.select(*HEALTH_DAY_KEY, col("resolved_distance").alias("distance")),
    ]
    return health.day_totals(union_by_name(readings)).select(
        *HEALTH_DAY_KEY, health.mean_weight(), "distance"
    )


def single_runs(fetched: DataFrame) -> DataFrame:
    """Deduplicate dated runs, keeping the lowest activity id in each duplicate group."""
    required_columns = [
        "athlete_id",
        "activity_id",
        "start_date",
        "start_date_local",
        "distance",
        "moving_time",
    ]
    uploads = materialize(
        activities.get_latest_activities(fetched)
        .filter("is_run")
        .select(*required_columns)
    )
    uploads = uploads.withColumn("type", lit(activities.RUN))
    runs = activities.filter_runs(uploads)
    duplicates = materialize(
        semi_join(find_duplicate_groups(uploads), runs.select("activity_id"))
    )
    canonical_ids = duplicates.groupBy("group_id").agg(
        F.min("activity_id").alias("activity_id")
    )
    return anti_join(runs, anti_join(duplicates, canonical_ids).select("activity_id"))


def corrected_training_log(
    spark: SparkSession, data_dir: str, *, since: date = LOG_SINCE
) -> DataFrame:
    """Build the log without mistyped weights, double-counted distance or duplicate runs.

    Returns the same columns as ``training_log`` and applies no activity limit.
    """
    inputs = (table.read(spark, data_dir) for table in (WEIGHINGS, SPANS, SOURCE_APPS))
    tasks = [
        partial(corrected_days, *inputs),
        partial(single_runs, ACTIVITIES.read(spark, data_dir)),
    ]
    days, runs = run_concurrently(spark, tasks)
    summary = health.summary(health.daily_stats(days))
    return join_unlimited_log(
        *materialize_all(summary, activities.with_metrics(runs)), since
    )
