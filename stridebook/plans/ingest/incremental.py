"""Load fetched activities incrementally and detect those a start-time cursor would miss."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from stridebook.functions.clock import to_midnight
from stridebook.operators import activities
from stridebook.operators.frames import union_by_name
from stridebook.operators.running import with_running_aggregate
from stridebook.sinks.folders import job_folder
from stridebook.sinks.merging import MergeTable, load_incrementally
from stridebook.sources.tables import ACTIVITIES

STORED_FIELDS = [
    "activity_id",
    "athlete_id",
    "start_date",
    "start_date_local",
    "type",
    "distance",
    "moving_time",
    "fetched_at",
]


def activity_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the current-activities table, which tracks each activity's first and last load."""
    columns = {name: ACTIVITIES.columns[name] for name in STORED_FIELDS}
    columns |= {"first_load": "int", "last_load": "int"}
    return MergeTable(spark, path, columns, ["activity_id"])


def apply_fetches(
    table: MergeTable, fetched: DataFrame, load: int, cursor: str | None = None
) -> None:
    """Upsert fetched rows. The latest fetch replaces the whole row, regardless of arrival order."""
    latest = activities.get_latest_activities(fetched.select(*STORED_FIELDS))
    latest = latest.withColumn("first_load", lit(load))
    if not table.is_new():
        # At most two rows per activity: the stored one and this load's latest.
        combined = union_by_name(
            [table.read(among=latest.select("activity_id")), latest]
        )
        first_load = F.min("first_load").over(Window.partitionBy("activity_id"))
        latest = activities.get_latest_activities(
            combined.withColumn("first_load", first_load)
        )
    table.merge(load, latest.withColumn("last_load", lit(load)), cursor=cursor)


def activity_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    loads_before: Sequence[date] = (date(2025, 1, 1), date(2025, 3, 1)),
    output: str | None = None,
) -> DataFrame:
    """Update the current-activities table, merging only rows fetched since the last load.

    The backfill runs as one load per date in ``loads_before`` plus one for the remainder; each
    later run on the same output adds one more. Returns the stored ``activities`` table.
    """
    output_dir = job_folder(spark, "activity_incremental_load", output)
    table = activity_table(spark, f"{output_dir}/activities")
    bounds = [to_midnight(day) for day in sorted(loads_before)]
    load_incrementally(
        table, ACTIVITIES.read(spark, data_dir), "fetched_at", bounds, apply_fetches
    )
    return table.read()


def find_cursor_misses(fetched: DataFrame) -> DataFrame:
    """Find activities at or behind the athlete's start-time high-water mark when first fetched."""
    fetch_key = ["athlete_id", "fetched_at"]
    cursors = with_running_aggregate(
        fetched.groupBy(*fetch_key).agg(F.max("start_date").alias("latest_start")),
        "max",
        col("latest_start"),
        keys=["athlete_id"],
        order=["fetched_at"],
    ).select(*fetch_key, col("preceding").alias("cursor_at"))
    first_seen = fetched.groupBy("activity_id").agg(
        *(min_by(name, "fetched_at").alias(name) for name in (*fetch_key, "start_date"))
    )
    lookback = (
        (col("cursor_at") - col("start_date")).cast("long").alias("lookback_seconds")
    )
    return (
        first_seen.join(cursors, fetch_key)
        .filter("start_date <= cursor_at")
        .select(
            "activity_id",
            "athlete_id",
            "start_date",
            "fetched_at",
            "cursor_at",
            lookback,
        )
    )


def activity_cursor_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving activities a start-time cursor would miss, to size its lookback window."""
    return find_cursor_misses(ACTIVITIES.read(spark, data_dir))
