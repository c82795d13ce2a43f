"""Join daily health statistics and runs to build the training log.

The log has one row per run, enriched with that day's health metrics, plus one row for each day with
health data but no run. The schema is the same whether or not there are runs.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from stridebook.functions.values import nan_to_null
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.frames import anti_join, skew_join, union_by_name
from stridebook.operators.health import summary
from stridebook.operators.ranking import top_n_per_group

LOG_DAY_KEY = ["athlete_id", "date"]
LOG_METRICS = [
    "weight_lbs",
    "distance_miles_hc",
    "distance_miles_7d_sum",
    "distance_miles_strava",
    "moving_time_minutes",
    "minutes_per_mile",
]


def join_log(stats: DataFrame, runs: DataFrame, since: date | None = None) -> DataFrame:
    """Build the log from daily statistics and a bounded number of runs per athlete.

    The ``since`` filter is applied after the statistics are computed, so the first rolling sums
    still include earlier dates.
    """
    days, runs = _prepare_join_inputs(stats, runs, since)
    return days.join(runs, LOG_DAY_KEY, "full").select(*RUN_KEY, *LOG_METRICS)


def join_unlimited_log(
    stats: DataFrame, runs: DataFrame, since: date | None = None
) -> DataFrame:
    """Return the same rows as ``join_log``, supporting any number of runs per day.

    Avoids a full outer join, which unlike a left join cannot split a skewed key. Both inputs are
    scanned multiple times.
    """
    days, runs = _prepare_join_inputs(stats, runs, since)
    rest_days = anti_join(days, runs.select(*LOG_DAY_KEY).distinct())
    run_days = skew_join(runs, days, LOG_DAY_KEY, "left", spread_by="activity_id")
    return union_by_name([run_days, rest_days]).select(*RUN_KEY, *LOG_METRICS)


def last_rows(log_df: DataFrame, n: int) -> DataFrame:
    """Return each athlete's latest ``n`` rows, which may include only some of a day's runs."""
    return top_n_per_group(
        log_df, ["athlete_id"], [desc("date"), desc("activity_id")], n
    )


def with_log_position(log_df: DataFrame) -> DataFrame:
    """Add ``log_position``, a 1-based row number per athlete.

    The window size is bounded by the number of dates and the activity limit.
    """
    window = Window.partitionBy("athlete_id").orderBy("date", "activity_id")
    return log_df.withColumn("log_position", row_number().over(window))


def format_for_export(log_df: DataFrame) -> DataFrame:
    """Format a bounded log for export, with a leading date string and per-athlete row numbers."""
    return with_log_position(log_df).select(
        col("date").cast("string"),
        "athlete_id",
        "log_position",
        *(nan_to_null(col(name)).alias(name) for name in LOG_METRICS),
    )


def _prepare_join_inputs(
    stats: DataFrame, runs: DataFrame, since: date | None
) -> tuple[DataFrame, DataFrame]:
    date_filter = lit(True) if since is None else col("date") >= since
    days = summary(stats).withColumnsRenamed(
        {"local_date": "date", "distance_miles": "distance_miles_hc"}
    )
    runs = runs.withColumnRenamed("distance_miles", "distance_miles_strava")
    return days.filter(date_filter), runs.filter(date_filter)
