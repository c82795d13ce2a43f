"""Daily metrics with time zone correction, midnight splitting and date gap filling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    row_number,
    when,
)

from stridebook.functions.clock import DAY_MS
from stridebook.functions.units import health_miles
from stridebook.operators import health
from stridebook.operators.frames import union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.intervals import split_by_cell
from stridebook.operators.series import daily_window, fill_calendar
from stridebook.operators.zones import with_zone_date
from stridebook.sources.tables import ATHLETES, SPANS, WEIGHINGS


def aggregate_by_zone_date(
    weighings: DataFrame, spans: DataFrame, athletes: DataFrame
) -> DataFrame:
    """Aggregate weight and distance by date in the athlete's time zone, or else by stored date."""
    readings = union_by_name(
        [
            health.weight_readings(weighings, col("time").alias("instant"), "row_id"),
            health.distance_readings(
                spans, col("start_time").alias("instant"), "row_id"
            ),
        ]
    ).withColumnRenamed("local_date", "stored_date")
    return (
        with_zone_date(readings, "instant", athletes)
        .withColumn("local_date", coalesce("zone_date", "stored_date"))
        .filter("local_date IS NOT NULL")
        .groupBy(*HEALTH_DAY_KEY)
        .agg(
            avg("weight").alias("weight"),
            F.sum("distance").alias("distance"),
            count_if(col("stored_date") != col("local_date")).alias("moved_records"),
        )
    )


def dst_corrected_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weight and distance, correcting stored dates that ignore daylight saving."""
    return aggregate_by_zone_date(
        *(table.read(spark, data_dir) for table in (WEIGHINGS, SPANS, ATHLETES))
    )


def split_at_midnight(spans: DataFrame) -> DataFrame:
    """Prorate each span's metres by duration across the local dates it covers."""
    start = col("local_date_time_start_time")
    # A span without a valid end gets a 1 ms duration, which assigns it to its start date.
    end = greatest("local_date_time_end_time", start + 1)
    valid_spans = SPANS.dated(
        SPANS.with_sound_clocks(spans).filter("distance IS NOT NULL")
    )
    segments = split_by_cell(
        valid_spans.withColumns({"start": start, "end": end}), DAY_MS
    )
    fraction = (col("high") - col("low")) / (col("end") - col("start"))
    local_date = date_from_unix_date(col("cell").cast("int")).alias("local_date")
    return segments.groupBy("athlete_id", local_date).agg(
        F.sum(col("distance") * fraction).alias("distance"),
        count("*").alias("span_count"),
    )


def midnight_split_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, prorating spans that cross midnight over the days they cover."""
    return split_at_midnight(SPANS.read(spark, data_dir))


def calendar_totals(spans: DataFrame) -> DataFrame:
    """Compute daily and rolling miles for every date from an athlete's first span to their last."""
    has_records = col("days_after") == 0
    calendar = fill_calendar(health.distance_days(spans), "local_date").select(
        *HEALTH_DAY_KEY,
        has_records.alias("has_records"),
        when(has_records, health_miles(col("distance")))
        .otherwise(0.0)
        .alias("distance_miles"),
    )

    def rolling_sum(days: int) -> Column:
        window = daily_window("local_date").rowsBetween(1 - days, 0)
        is_full_window = row_number().over(daily_window("local_date")) >= days
        return when(is_full_window, F.sum("distance_miles").over(window))

    return calendar.withColumns(
        {"miles_7_days": rolling_sum(7), "miles_28_days": rolling_sum(28)}
    )


def calendar_rolling_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling distance over 7 and 28 calendar days, unlike the log's seven-row sum."""
    return calendar_totals(SPANS.read(spark, data_dir))
