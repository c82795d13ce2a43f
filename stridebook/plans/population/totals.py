"""Totals and rankings over all athletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    when,
)

from stridebook.functions.clock import month_start
from stridebook.functions.units import minutes, run_miles
from stridebook.functions.values import sum_or_zero
from stridebook.operators import activities
from stridebook.operators.running import with_running_aggregate
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

_FINEST_GRAIN = ["athlete_id", "month_start", "type"]
GRAINS = {
    "athlete_month_type": _FINEST_GRAIN,
    "athlete_month": ["athlete_id", "month_start"],
    "month_type": ["month_start", "type"],
    "all": [],
}


def roll_up_types(latest_activities: DataFrame) -> DataFrame:
    """Pre-aggregate activities at the finest grain, then roll up to each of ``GRAINS``."""
    base_totals = (
        latest_activities.filter("start_date_local IS NOT NULL")
        .withColumn("month_start", month_start(col("start_date_local").cast("date")))
        .groupBy(*_FINEST_GRAIN)
        .agg(
            count("*").alias("activities"),
            F.sum(run_miles(col("distance"))).alias("miles"),
            F.sum(minutes(col("moving_time"))).alias("minutes"),
        )
        .withColumn("athlete", col("athlete_id"))
    )

    def get_grouping_id(columns: list[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(_FINEST_GRAIN))
            if name not in columns
        )

    grain = coalesce(
        *(
            when(grouping_id() == get_grouping_id(keys), name)
            for name, keys in GRAINS.items()
        )
    )
    measures = {
        "activity_count": F.sum("activities"),
        "athlete_count": count_distinct("athlete"),
        "distance_miles": sum_or_zero("miles"),
        "moving_time_minutes": sum_or_zero("minutes"),
    }
    return (
        base_totals.groupingSets(list(GRAINS.values()), *_FINEST_GRAIN)
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in measures.items())
        )
        .select("grain", *_FINEST_GRAIN, *measures)
    )


def activity_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per athlete and activity type, with subtotals and a grand total."""
    return roll_up_types(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir))
    )


def rank_weeks(weekly_totals: DataFrame) -> DataFrame:
    """Rank weekly totals within their week, without sorting a whole week in one task."""
    rank_key = ["week_start", "total"]
    weekly_totals = materialize(weekly_totals.withColumn("total", F.round("metres", 3)))
    cumulative_counts = with_running_aggregate(
        weekly_totals.groupBy(*rank_key).count(),
        "sum",
        col("count"),
        keys=["week_start"],
        order=[desc("total")],
    )
    higher_count = col("preceding")
    athlete_count = col("overall")
    return weekly_totals.join(cumulative_counts, rank_key).select(
        "week_start",
        "athlete_id",
        col("miles").alias("run_miles"),
        (higher_count + 1).alias("week_rank"),
        athlete_count.alias("athlete_count"),
        ((athlete_count - higher_count) / athlete_count).alias("share_at_or_below"),
    )


def weekly_mileage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every athlete's weekly running distance among all athletes who ran that week."""
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    return rank_weeks(activities.weekly_miles(runs))
