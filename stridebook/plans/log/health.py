"""Daily weight, distance and steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from stridebook.defaults import EXPORT_NAME, REPORT_ROWS
from stridebook.functions.values import positive
from stridebook.operators import health
from stridebook.operators.frames import union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.ranking import validate_count, top_n_per_group
from stridebook.sinks.folders import job_folder
from stridebook.sinks.reports import write_report
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources.drive import current_exports
from stridebook.sources.exports import scan_records, unreadable_files
from stridebook.sources.tables import SPANS, STEPS, WEIGHINGS


def health_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean weight and total distance in metric and imperial, with rolling totals.

    The "7d" totals span seven rows, not seven days, and are null unless all seven have a distance.
    """
    daily_health = health.health_days(
        WEIGHINGS.read(spark, data_dir), SPANS.read(spark, data_dir)
    )
    return health.daily_stats(daily_health)


def recent_health_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = REPORT_ROWS,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Compute weight and distance for each athlete's latest days directly from their export.

    Writes ``stats``, a ``report`` with one decimal place and a ``quarantine`` of unreadable exports.
    """
    validate_count(days)
    output_dir = job_folder(spark, "recent_health_stats", output)
    files = current_exports(spark, data_dir, landing, file_name)
    scanned = materialize(health.aggregate_export_days(scan_records(files)))
    write_table(unreadable_files(scanned), f"{output_dir}/quarantine")

    stats = health.summary(health.daily_stats(health.filter_dated_days(scanned)))
    latest = top_n_per_group(stats, ["athlete_id"], [desc("local_date")], days)
    stored = write_table(latest, f"{output_dir}/stats")
    write_report(stored, f"{output_dir}/report", HEALTH_DAY_KEY)
    return stored


def step_days(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Sum ``steps`` and ``distance`` for each athlete and date with a steps record."""
    step_counts = steps.select(
        "athlete_id", STEPS.local_date, coalesce("step_count", lit(0)).alias("steps")
    )
    return (
        union_by_name([step_counts, health.distance_readings(spans)])
        .filter("local_date IS NOT NULL")
        .groupBy(*HEALTH_DAY_KEY)
        .agg(F.sum("steps").alias("steps"), F.sum("distance").alias("distance"))
        .filter("steps IS NOT NULL")
    )


def daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps with their seven-row rolling sum, distance and implied step length."""
    daily_totals = step_days(STEPS.read(spark, data_dir), SPANS.read(spark, data_dir))
    return daily_totals.select(
        *HEALTH_DAY_KEY,
        "steps",
        health.rolling_sum(col("steps")).alias("steps_7d_sum"),
        "distance",
        (col("distance") / positive(col("steps"))).alias("metres_per_step"),
    )
