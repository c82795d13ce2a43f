"""Aggregate health records to one row per athlete and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from stridebook.functions.units import health_miles, to_kilometres, to_pounds
from stridebook.functions.values import positive
from stridebook.operators.frames import union_by_name
from stridebook.operators.series import daily_window
from stridebook.sources.tables import SPANS, WEIGHINGS

HEALTH_DAY_KEY = ["athlete_id", "local_date"]
ROLLING_ROWS = 7
SUMMARY_METRICS = ["weight_lbs", "distance_miles", "distance_miles_7d_sum"]


def weight_readings(weighings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project weighings to readings with ``athlete_id``, ``local_date`` and ``weight``."""
    return weighings.select("athlete_id", WEIGHINGS.local_date, "weight", *extra_cols)


def distance_readings(spans: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project spans to readings with ``athlete_id``, ``local_date`` and ``distance``.

    Null distances are filled with 0, so that a day's total is null only if it has no span.
    """
    metres = coalesce("distance", lit(0.0)).alias("distance")
    return spans.select("athlete_id", SPANS.local_date, metres, *extra_cols)


def union_readings(
    weighings: DataFrame, spans: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Union weight and distance readings, so that one aggregation replaces two and a join."""
    return union_by_name(
        [weight_readings(weighings, *extra_cols), distance_readings(spans, *extra_cols)]
    )


def day_totals(
    readings: DataFrame, keys: Sequence[str] = HEALTH_DAY_KEY, *extra_aggs: Column
) -> DataFrame:
    """Aggregate readings with a non-null date into additive totals for incremental updates."""
    return (
        readings.filter("local_date IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("weight_sum"),
            count("weight").alias("weighings"),
            F.sum("distance").alias("distance"),
            *extra_aggs,
        )
    )


def mean_weight() -> Column:
    """Return the mean weight in grams for a ``day_totals`` row."""
    return (col("weight_sum") / positive(col("weighings"))).alias("weight")


def health_days(weighings: DataFrame, spans: DataFrame) -> DataFrame:
    """Return mean weight (g) and total distance (m) per athlete and date in either input."""
    return day_totals(union_readings(weighings, spans)).select(
        *HEALTH_DAY_KEY, mean_weight(), "distance"
    )


def weight_days(weighings: DataFrame) -> DataFrame:
    """Return the mean weight in grams for each athlete and date with a weighing."""
    return (
        WEIGHINGS.dated(weighings)
        .groupBy(*HEALTH_DAY_KEY)
        .agg(avg("weight").alias("weight"))
    )


def distance_days(spans: DataFrame) -> DataFrame:
    """Return the total distance in metres for each athlete and span start date."""
    dated_readings = distance_readings(spans).filter("local_date IS NOT NULL")
    return dated_readings.groupBy(*HEALTH_DAY_KEY).agg(
        F.sum("distance").alias("distance")
    )


def aggregate_export_days(export_records: DataFrame) -> DataFrame:
    """Aggregate scanned exports to mean weight (g) and total distance (m) per file and date.

    File status rows pass through with a null date, so the small result also feeds the quarantine.
    """
    metres = when(col("table_name") == SPANS.name, coalesce("distance", lit(0.0)))
    local_date = coalesce(WEIGHINGS.local_date, SPANS.local_date).alias("local_date")
    return export_records.groupBy(
        "athlete_id", local_date, "file_id", "status", "reason"
    ).agg(avg("weight").alias("weight"), F.sum(metres).alias("distance"))


def filter_dated_days(daily_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the daily health rows from ``aggregate_export_days``, dropping null dates."""
    return daily_df.filter("local_date IS NOT NULL").select(
        *HEALTH_DAY_KEY, *extra_cols, "weight", "distance"
    )


def rolling_window() -> WindowSpec:
    """Return a per-athlete window of the current and six preceding rows, ignoring date gaps."""
    return daily_window("local_date").rowsBetween(1 - ROLLING_ROWS, 0)


def rolling_sum(value: Column) -> Column:
    """Return the sum over ``rolling_window``, or null if it has under seven non-null values."""
    window = rolling_window()
    return when(count(value).over(window) == ROLLING_ROWS, F.sum(value).over(window))


def daily_stats(daily_df: DataFrame) -> DataFrame:
    """Add weight in pounds, and daily and rolling distances in miles and kilometres."""
    metres = col("distance")
    rolling_metres = col("rolling_metres")
    converted_cols = {
        "weight_lbs": to_pounds(col("weight")),
        "distance_miles": health_miles(metres),
        "distance_miles_7d_sum": health_miles(rolling_metres),
        "distance_km": to_kilometres(metres),
        "distance_km_7d_sum": to_kilometres(rolling_metres),
    }
    with_rolling_sum = daily_df.withColumn("rolling_metres", rolling_sum(metres))
    return with_rolling_sum.withColumns(converted_cols).drop("rolling_metres")


def summary(stats: DataFrame) -> DataFrame:
    """Select the key columns and the three health metrics shown in the log."""
    return stats.select(*HEALTH_DAY_KEY, *SUMMARY_METRICS)
