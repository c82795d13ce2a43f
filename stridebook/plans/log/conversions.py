"""Jobs that show each converted log value alongside its raw source value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridebook.functions import units
from stridebook.functions.clock import timestamp_from_ms
from stridebook.operators.frames import union_by_name
from stridebook.plans.log.stages import (
    daily_distance,
    daily_weight,
    health_summary,
    runs_only,
)
from stridebook.sinks.reports import format_for_display
from stridebook.sources.tables import RECORD_TABLES, SPANS


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted distance spans with their five epoch-ms columns as timestamps."""
    return SPANS.with_timestamps(SPANS.read(spark, data_dir))


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each health record's stored local time and the date it is attributed to."""
    return union_by_name(
        table.read(spark, data_dir).select(
            lit(table.name).alias("table_name"),
            "athlete_id",
            "row_id",
            timestamp_from_ms(col(table.local_time)).alias("local_time"),
            table.local_date,
        )
        for table in RECORD_TABLES
    )


def grams_to_pounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean weight in grams and pounds."""
    return daily_weight(spark, data_dir).withColumn(
        "weight_lbs", units.to_pounds(col("weight"))
    )


def meters_to_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily measured distance in metres and miles."""
    miles = units.health_miles(col("distance"))
    return daily_distance(spark, data_dir).withColumn("distance_miles", miles)


def meters_to_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily measured distance in metres and kilometres."""
    km = units.to_kilometres(col("distance"))
    return daily_distance(spark, data_dir).withColumn("distance_km", km)


def run_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distance in metres and miles."""
    miles = units.run_miles(col("distance"))
    return (
        runs_only(spark, data_dir)
        .drop("moving_time")
        .withColumn("distance_miles", miles)
    )


def seconds_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's moving time in seconds and minutes."""
    minutes = units.minutes(col("moving_time"))
    return (
        runs_only(spark, data_dir)
        .drop("distance")
        .withColumn("moving_time_minutes", minutes)
    )


def pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distance in metres, moving time in seconds and pace in minutes per mile."""
    minutes_per_mile = units.pace(col("moving_time"), col("distance"))
    return runs_only(spark, data_dir).withColumn("minutes_per_mile", minutes_per_mile)


def format_one_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily health summary in report format: strings with one decimal place."""
    return format_for_display(health_summary(spark, data_dir))
