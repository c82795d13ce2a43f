"""Marathon training metrics: athlete readiness and finishers' pre-race mileage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from stridebook.defaults import AS_OF
from stridebook.functions.clock import week_start
from stridebook.functions.units import RACE_METRES, minutes, run_miles
from stridebook.functions.values import sum_or_zero
from stridebook.operators import activities
from stridebook.operators.quantiles import exact_median
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

READINESS_WEEKS = 12
BUILDUP_WEEKS = 16
# Riegel's formula: finish time scales with distance raised to this power.
FATIGUE_EXPONENT = 1.06
# Range of recorded distances, in metres, for which a race counts as a marathon.
MARATHON_DISTANCE_RANGE = (42_000, 43_500)


def compute_readiness(runs: DataFrame, as_of: date) -> DataFrame:
    """Aggregate plausible runs over the twelve full weeks before the week of ``as_of``."""
    monday = as_of - timedelta(days=as_of.weekday())
    in_period = col("date").between(
        monday - timedelta(weeks=READINESS_WEEKS), monday - timedelta(1)
    )
    metres = col("distance")
    projected_minutes = minutes(col("moving_time")) * F.pow(
        RACE_METRES["marathon"] / metres, FATIGUE_EXPONENT
    )
    weekly_stats = (
        runs.filter(activities.is_plausible() & in_period)
        .groupBy("athlete_id", week_start("date"))
        .agg(
            F.sum(run_miles(metres)).alias("miles"),
            F.max(run_miles(metres)).alias("longest"),
            count_if(metres >= RACE_METRES["half"]).alias("long_runs"),
            F.min(when(metres >= RACE_METRES["5k"], projected_minutes)).alias(
                "projection"
            ),
        )
    )
    return weekly_stats.groupBy("athlete_id").agg(
        count("*").alias("active_weeks"),
        (F.sum("miles") / READINESS_WEEKS).alias("mean_week_miles"),
        F.max("miles").alias("peak_week_miles"),
        F.max("longest").alias("longest_run_miles"),
        F.sum("long_runs").alias("long_runs"),
        F.min("projection").alias("projected_minutes"),
    )


def marathon_readiness(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarise each athlete's last twelve weeks and project a marathon time from the best run."""
    return compute_readiness(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)), as_of
    )


def compute_buildup(runs: DataFrame) -> DataFrame:
    """Compute mean and exact median mileage per week before a marathon, by finish time in hours."""
    is_marathon = (
        activities.is_race()
        & activities.is_timed()
        & col("distance").between(*MARATHON_DISTANCE_RANGE)
    )
    finish_hours = when(is_marathon, floor(col("moving_time") / 3600)).alias(
        "finish_hours"
    )
    daily_totals = materialize(
        runs.filter("distance > 0")
        .groupBy("athlete_id", "date", finish_hours)
        .agg(count("*").alias("runs"), F.sum(run_miles(col("distance"))).alias("miles"))
    )

    group_cols = ["finish_hours", "weeks_before"]
    buildup_days = (
        daily_totals.filter("finish_hours IS NOT NULL")
        .withColumn("days_before", explode(sequence(lit(1), lit(7 * BUILDUP_WEEKS))))
        .select(
            "athlete_id",
            col("date").alias("race_day"),
            col("runs").alias("marathons"),
            "finish_hours",
            ceil(col("days_before") / 7).cast("int").alias("weeks_before"),
            date_sub("date", "days_before").alias("date"),
        )
    )
    weekly_totals = materialize(
        buildup_days.join(
            daily_totals.select("athlete_id", "date", "miles"),
            ["athlete_id", "date"],
            "left",
        )
        .groupBy("athlete_id", "race_day", "marathons", *group_cols)
        .agg(sum_or_zero("miles").alias("miles"))
    )
    means = weekly_totals.groupBy(*group_cols).agg(
        (F.sum(col("miles") * col("marathons")) / F.sum("marathons")).alias(
            "mean_miles"
        )
    )
    medians = exact_median(
        weekly_totals, group_cols, col("miles"), copies=col("marathons")
    )
    return means.join(medians, group_cols).select(
        *group_cols,
        col("size").alias("marathons"),
        "mean_miles",
        col("median").alias("median_miles"),
    )


def marathon_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise marathon finishers' mileage in each of the 16 pre-race weeks, by finish time."""
    return compute_buildup(activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)))
