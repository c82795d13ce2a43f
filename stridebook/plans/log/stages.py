"""Individual stages of the training log pipeline, for tracing the lineage of a value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stridebook.defaults import AS_OF, LOG_SINCE, REPORT_ROWS
from stridebook.operators import activities, health, log
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.ranking import top_n_per_group
from stridebook.plans.log.health import health_daily_stats
from stridebook.plans.log.training import build_log
from stridebook.sources.tables import ACTIVITIES, SPANS, WEIGHINGS


def daily_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weight in grams per athlete and stored local date; null if all values are null."""
    return health.weight_days(WEIGHINGS.read(spark, data_dir))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total metres per athlete and stored local start date; 0 if all values are null."""
    return health.distance_days(SPANS.read(spark, data_dir))


def weight_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weight and distance for every day that has either."""
    return health.health_days(
        WEIGHINGS.read(spark, data_dir), SPANS.read(spark, data_dir)
    )


def rolling_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distance in miles and its seven-row rolling sum."""
    stats = health_daily_stats(spark, data_dir)
    return stats.select(*HEALTH_DAY_KEY, "distance_miles", "distance_miles_7d_sum")


def rolling_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distance in kilometres and its seven-row rolling sum."""
    stats = health_daily_stats(spark, data_dir)
    return stats.select(*HEALTH_DAY_KEY, "distance_km", "distance_km_7d_sum")


def health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health side of the log join: daily pounds, miles and rolling miles."""
    return health.summary(health_daily_stats(spark, data_dir))


def last_n_rows(
    spark: SparkSession, data_dir: str, *, rows: int = REPORT_ROWS
) -> DataFrame:
    """Return each athlete's latest daily health rows from the extracted tables."""
    return top_n_per_group(
        health_summary(spark, data_dir), ["athlete_id"], [desc("local_date")], rows
    )


def activities_before(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the deduplicated activities of any type that started by the end of ``as_of``."""
    started = activities.filter_started_by(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir)), as_of
    )
    return started.select("athlete_id", "activity_id", "start_date", "type")


def runs_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated activities that count as runs, with raw metres and seconds."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return runs.select(*RUN_KEY, "distance", "moving_time")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run side of the log join before any limit: miles, minutes and pace per run."""
    return activities.with_metrics(runs_only(spark, data_dir))


def health_runs_join(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the joined log before its cutoff date is applied."""
    return build_log(spark, data_dir, as_of)


def log_since(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, since: date = LOG_SINCE
) -> DataFrame:
    """Preview the rows that ``training_log`` would store, without writing anything."""
    return build_log(spark, data_dir, as_of, since=since)


def sort_by_date(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the joined log sorted by ``RUN_KEY``, with a row number per athlete."""
    return log.with_log_position(build_log(spark, data_dir, as_of)).orderBy(*RUN_KEY)


def log_export_rows(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, since: date = LOG_SINCE
) -> DataFrame:
    """Preview the rows of a CSV export, without writing anything."""
    return log.format_for_export(build_log(spark, data_dir, as_of, since=since))
