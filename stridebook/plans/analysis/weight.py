"""Body weight trends and their relationship to running. Only positive weights are used."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    isnotnull,
    lead,
    lit,
    stddev_pop,
    struct,
    try_divide,
    try_multiply,
    var_pop,
    when,
)

from stridebook.defaults import LOG_SINCE
from stridebook.functions.clock import HOUR_US, US_PER_MS, to_epoch_us, week_start
from stridebook.functions.units import to_pounds
from stridebook.operators import activities, health
from stridebook.operators.activities import ATHLETE_WEEK_KEY, RUN_KEY
from stridebook.operators.frames import union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.huber import huber_lines
from stridebook.operators.quantiles import exact_median
from stridebook.operators.running import with_running_aggregate
from stridebook.operators.series import daily_window, fill_calendar
from stridebook.sources.tables import ACTIVITIES, WEIGHINGS

MAX_WEIGHT_AGE_HOURS = 720
MIN_WEEK_PAIRS = 4
MIN_TREND_DATES = 5
# Huber threshold: a measurement's influence is capped once its residual exceeds this many pounds.
TREND_TOLERANCE_LBS = 2.0


def with_last_weight(runs: DataFrame, weighings: DataFrame) -> DataFrame:
    """As-of join each run to the latest weight measurement in the 30 days up to its start."""
    time_us = try_multiply("time", lit(US_PER_MS)).alias("at")
    weights = (
        weighings.filter("weight > 0")
        .select("athlete_id", time_us, "row_id", "weight")
        .dropna()
    )
    # A run without a UTC start gets no weight; its local start is used only for ordering.
    run_starts = runs.select(
        *RUN_KEY,
        to_epoch_us(coalesce("start_date", "start_date_local")).alias("at"),
        isnotnull("start_date").alias("has_start"),
    )
    timeline = with_running_aggregate(
        union_by_name([weights, run_starts]),
        "max",
        when(isnotnull("row_id"), struct("at", "row_id", "weight")),
        keys=["athlete_id"],
        order=["at", asc_nulls_first("activity_id"), "row_id"],
    )
    age_hours = (col("at") - col("preceding.at")) / HOUR_US
    is_match = col("has_start") & (age_hours <= MAX_WEIGHT_AGE_HOURS)
    return timeline.filter("activity_id IS NOT NULL").select(
        "athlete_id",
        "activity_id",
        "date",
        when(is_match, col("preceding.row_id")).alias("weight_row_id"),
        when(is_match, to_pounds(col("preceding.weight"))).alias("weight_lbs"),
        when(is_match, age_hours).alias("age_hours"),
    )


def run_weight_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the last known weight to each run, since the log's same-day join rarely matches."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return with_last_weight(runs, WEIGHINGS.read(spark, data_dir))


def interpolate_weight(weighings: DataFrame) -> DataFrame:
    """Linearly interpolate daily weight, in pounds, from the first measured day to the last."""
    weight_lbs = to_pounds(col("weight"))
    measured_days = health.weight_days(weighings.filter("weight > 0")).withColumn(
        "change", lead(weight_lbs).over(daily_window("local_date")) - weight_lbs
    )
    is_measured = col("days_after") == 0
    interpolated = weight_lbs + col("change") * col("days_after") / col("days_to_next")
    return fill_calendar(measured_days, "local_date").select(
        *HEALTH_DAY_KEY,
        when(is_measured, weight_lbs).otherwise(interpolated).alias("weight_lbs"),
        is_measured.alias("is_measured"),
        when(is_measured, 0).otherwise(col("days_to_next")).alias("gap_days"),
    )


def weight_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily weight series per athlete from irregular measurements."""
    return interpolate_weight(WEIGHINGS.read(spark, data_dir))


def regress_weight_on_miles(runs: DataFrame, weighings: DataFrame) -> DataFrame:
    """Regress the change in median weight from each week to the next on that week's mileage."""
    weights = WEIGHINGS.dated(weighings.filter("weight > 0"))
    weekly_medians = exact_median(
        weights.withColumn("week_start", week_start("local_date")),
        ATHLETE_WEEK_KEY,
        col("weight"),
    )
    week_window = daily_window("week_start")
    has_next_week = datediff(lead("week_start").over(week_window), "week_start") == 7
    change = to_pounds(lead("median").over(week_window) - col("median"))
    pairs = (
        weekly_medians.withColumn("change", when(has_next_week, change))
        .filter("change IS NOT NULL")
        .join(activities.weekly_miles(runs), ATHLETE_WEEK_KEY, "left")
        .fillna(0.0, ["miles"])
    )

    def has_variance(col_name: str) -> Column:
        return F.max(col_name) - F.min(col_name) >= 1e-6

    def normalise_covariance(divisor: Column) -> Column:
        ratio = try_divide(covar_pop("miles", "change"), divisor)
        return when(has_variance("miles") & has_variance("change"), ratio)

    return (
        pairs.groupBy("athlete_id")
        .agg(
            count("*").alias("pair_count"),
            normalise_covariance(stddev_pop("miles") * stddev_pop("change")).alias(
                "correlation"
            ),
            normalise_covariance(var_pop("miles")).alias("lbs_per_mile"),
        )
        .filter(col("pair_count") >= MIN_WEEK_PAIRS)
    )


def mileage_weight_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per athlete how weekly mileage relates to weight change by the following week."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return regress_weight_on_miles(runs, WEIGHINGS.read(spark, data_dir))


def fit_weight_trends(weighings: DataFrame, cutoff: date) -> DataFrame:
    """Fit a Huber regression of weight on time for each athlete with enough measurement dates."""
    points = WEIGHINGS.dated(weighings.filter("weight > 0")).select(
        "athlete_id",
        (datediff("local_date", lit(cutoff)) / 7).alias("x"),
        to_pounds(col("weight")).alias("y"),
        col("row_id").alias("point_id"),
    )
    fits = huber_lines(
        points, "athlete_id", TREND_TOLERANCE_LBS, least_x_values=MIN_TREND_DATES
    )
    return fits.drop("is_final").withColumnsRenamed(
        {"size": "weighings", "intercept": "lbs_at_cutoff", "slope": "lbs_per_week"}
    )


def robust_weight_trend(
    spark: SparkSession, data_dir: str, *, cutoff: date = LOG_SINCE
) -> DataFrame:
    """Fit a weight trend per athlete that is robust to outliers such as mistyped entries."""
    return fit_weight_trends(WEIGHINGS.read(spark, data_dir), cutoff)
