"""Running progress metrics: best paces, streaks and training load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    isnull,
    lag,
    row_number,
    struct,
    try_divide,
    when,
)

from stridebook.functions.units import RACE_METRES, minutes, pace, run_miles
from stridebook.functions.values import sum_or_zero
from stridebook.operators import activities
from stridebook.operators.running import with_running_aggregate
from stridebook.operators.series import daily_window, fill_calendar, with_ewma
from stridebook.sources.tables import ACTIVITIES

# Averaging period, in days, for each training load metric.
LOAD_DAYS = {"chronic_load": 42, "acute_load": 7}


def best_paces(runs: DataFrame) -> DataFrame:
    """Return the runs that set a new personal best pace in their distance band."""
    metres = col("distance")
    longest_first = reversed(RACE_METRES.items())
    band = coalesce(*(when(metres >= length, name) for name, length in longest_first))
    order_cols = ["start_date_local", "activity_id"]
    minutes_per_mile = pace(col("moving_time"), metres).alias("minutes_per_mile")
    eligible_runs = runs.filter(
        activities.is_plausible() & (metres >= RACE_METRES["5k"])
    ).select("athlete_id", band.alias("band"), *order_cols, "date", minutes_per_mile)
    # Ties go to the earlier run, so equalling a personal best does not replace it.
    rounded_pace = F.round("minutes_per_mile", 6)
    running_bests = with_running_aggregate(
        eligible_runs,
        "min",
        struct(rounded_pace.alias("compared"), *order_cols, "minutes_per_mile"),
        keys=["athlete_id", "band"],
        order=order_cols,
    )
    return running_bests.filter(
        isnull("preceding") | (rounded_pace < col("preceding.compared"))
    ).select(
        "athlete_id",
        "band",
        "activity_id",
        "date",
        "minutes_per_mile",
        col("preceding.minutes_per_mile").alias("previous_best"),
        (col("activity_id") == col("overall.activity_id")).alias("still_stands"),
    )


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's progression of best paces over 5k, 10k, half marathon and marathon."""
    return best_paces(activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)))


def find_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive dates with a run."""
    daily_totals = runs.groupBy("athlete_id", "date").agg(
        count("*").alias("runs"), F.sum(run_miles(col("distance"))).alias("miles")
    )
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its key.
    streak_key = date_sub("date", row_number().over(daily_window("date")))
    previous_end = lag("last_date").over(daily_window("first_date"))
    return (
        daily_totals.withColumn("streak", streak_key)
        .groupBy("athlete_id", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.sum("runs").alias("run_count"),
            sum_or_zero("miles").alias("distance_miles"),
        )
        .withColumn("rest_days_before", datediff("first_date", previous_end) - 1)
        .drop("streak")
    )


def run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's streaks of consecutive running days and the gaps between them."""
    return find_streaks(activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)))


def compute_load_curves(runs: DataFrame) -> DataFrame:
    """Compute EWMAs of running minutes for each date from the first run to the last."""
    run_days = (
        runs.filter("moving_time > 0")
        .groupBy("athlete_id", "date")
        .agg(F.sum(minutes(col("moving_time"))).alias("minutes"))
    )
    load = when(col("days_after") == 0, col("minutes")).otherwise(0.0)
    daily_load = fill_calendar(run_days, "date").select(
        "athlete_id", "date", load.alias("load_minutes")
    )
    curves = with_ewma(daily_load, "date", col("load_minutes"), LOAD_DAYS)
    return curves.withColumn("load_ratio", try_divide("acute_load", "chronic_load"))


def training_load_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily chronic and acute training load as exponentially weighted moving averages."""
    return compute_load_curves(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    )
