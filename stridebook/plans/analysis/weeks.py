"""Weekly training summaries and mileage phases. Weeks start on Monday."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    flatten,
    get,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)

from stridebook.functions.clock import week_start
from stridebook.functions.units import health_miles, to_pounds, run_miles
from stridebook.functions.values import positive, sum_or_zero
from stridebook.operators import activities, health
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.changepoints import find_segment_bounds
from stridebook.operators.frames import union_by_name
from stridebook.operators.series import daily_window
from stridebook.sources.tables import ACTIVITIES, SPANS, WEIGHINGS

RAMP_WEEKS = 4
# Changepoint penalty: the error reduction, in squared miles, required to add another phase.
PHASE_PENALTY = 200.0


def summarise_weeks(daily_health: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per athlete and week that has health data or a run."""
    daily_health = daily_health.withColumnsRenamed(
        {"local_date": "date", "distance": "span_distance"}
    )
    miles = run_miles(col("distance"))
    weekly_stats = (
        union_by_name([daily_health, runs.select(*RUN_KEY, "distance", "moving_time")])
        .groupBy("athlete_id", week_start("date").alias("week_start"))
        .agg(
            count("activity_id").alias("run_count"),
            sum_or_zero(miles).alias("run_miles"),
            F.max(miles).alias("longest_run_miles"),
            activities.overall_pace().alias("minutes_per_mile"),
            health_miles(sum_or_zero("span_distance")).alias("health_miles"),
            to_pounds(avg("weight")).alias("weight_lbs"),
        )
    )
    trailing_window = (
        Window.partitionBy("athlete_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * RAMP_WEEKS, -7)
    )
    trailing_mean = F.sum("run_miles").over(trailing_window) / RAMP_WEEKS
    return weekly_stats.withColumn("ramp", col("run_miles") / positive(trailing_mean))


def weekly_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mileage, longest run, pace, total movement and weight per athlete and week.

    ``ramp`` is the week's mileage divided by the mean of the previous four calendar weeks.
    """
    daily_health = health.health_days(
        WEIGHINGS.read(spark, data_dir), SPANS.read(spark, data_dir)
    )
    return summarise_weeks(
        daily_health, activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    )


def split_into_phases(
    weekly_miles: DataFrame, penalty: float = PHASE_PENALTY
) -> DataFrame:
    """Segment each athlete's weekly mileage into steady phases, filling missing weeks with 0."""
    days_to_next = datediff(
        lead("week_start").over(daily_window("week_start")), "week_start"
    )
    padding = array_repeat(
        lit(0.0), (coalesce(days_to_next, lit(7)) / 7 - 1).cast("int")
    )
    chunks = sort_array(collect_list(struct("week_start", "piece")))
    mileage_series = (
        weekly_miles.withColumn("piece", concat(array("miles"), padding))
        .groupBy("athlete_id")
        .agg(F.min("week_start").alias("opening"), flatten(chunks.piece).alias("miles"))
        .withColumn("bounds", find_segment_bounds(col("miles"), penalty))
    )

    def build_phase(phase_number: Column) -> Column:
        start = get("bounds", phase_number - 1)
        stop = get("bounds", phase_number)
        miles = F.slice("miles", start + 1, stop - start)
        total = aggregate(miles, lit(0.0), lambda acc, x: acc + x)
        return struct(
            phase_number.alias("phase_no"),
            date_add("opening", 7 * start).alias("first_week"),
            date_add("opening", 7 * (stop - 1)).alias("last_week"),
            (total / (stop - start)).alias("mean_miles"),
        )

    phase_numbers = sequence(lit(1), array_size("bounds") - 1)
    return mileage_series.select(
        "athlete_id", inline(transform(phase_numbers, build_phase))
    )


def mileage_phases(
    spark: SparkSession, data_dir: str, *, penalty: float = PHASE_PENALTY
) -> DataFrame:
    """Split each athlete's weekly mileage into steady phases, such as build-up, peak and break."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return split_into_phases(activities.weekly_miles(runs), penalty)
