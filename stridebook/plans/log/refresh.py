"""Incrementally refresh stored daily statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, when

from stridebook.functions.clock import to_midnight_ms
from stridebook.operators import health
from stridebook.operators.frames import anti_join, union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY, ROLLING_ROWS, SUMMARY_METRICS
from stridebook.operators.ranking import top_n_per_group
from stridebook.sinks.folders import job_folder, scratch_scope
from stridebook.sinks.merging import AppendTable, MergeTable
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import SPANS, WEIGHINGS

STATISTICS = [
    "weight",
    "distance",
    "weight_lbs",
    "distance_miles",
    "distance_miles_7d_sum",
    "distance_km",
    "distance_km_7d_sum",
]
_SUM_COLUMNS = ["weight_sum", "weighings", "distance"]
_RECORD_KEY = ["athlete_id", "row_id", "is_span"]


def stats_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the daily statistics table, including the sums needed for incremental aggregation."""
    schema = {
        "athlete_id": "bigint",
        "local_date": "date",
        **dict.fromkeys(STATISTICS, "double"),
        "weight_sum": "double",
        "weighings": "bigint",
        "first_load": "int",
        "last_load": "int",
    }
    return MergeTable(spark, path, schema, HEALTH_DAY_KEY)


def apply_readings(table: MergeTable, readings: DataFrame, load_id: int) -> None:
    """Merge readings into their daily rows and recompute rolling sums for the next six rows."""
    if table.has(load_id):
        return
    daily_totals = health.day_totals(readings).withColumns(
        {"first_load": lit(load_id), "arrived": lit(True)}
    )
    if not table.is_new():
        daily_totals = _merge_with_stored_days(materialize(daily_totals), table)
    updates = (
        health.daily_stats(daily_totals.withColumn("weight", health.mean_weight()))
        .withColumn("affected", F.max("arrived").over(health.rolling_window()))
        .filter("affected")
        .withColumn("last_load", lit(load_id))
    )
    table.merge(load_id, updates)


def _merge_with_stored_days(incoming: DataFrame, table: MergeTable) -> DataFrame:
    """Add incoming daily totals to stored ones, including all rows that share a rolling window."""
    min_dates = incoming.groupBy("athlete_id").agg(
        F.min("local_date").alias("first_arrived")
    )
    stored = table.read(among=min_dates.select("athlete_id")).join(
        min_dates, "athlete_id"
    )
    # Days before an athlete's earliest incoming date form one group; only its last few are needed.
    group_key = when(col("local_date") >= col("first_arrived"), col("local_date"))
    stored = stored.select(
        *HEALTH_DAY_KEY, *_SUM_COLUMNS, "first_load", group_key.alias("since")
    )
    window_rows = top_n_per_group(
        stored, ["athlete_id", "since"], [desc("local_date")], ROLLING_ROWS - 1
    )
    return (
        union_by_name([window_rows, incoming])
        .repartition("athlete_id")
        .groupBy(*HEALTH_DAY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.min("first_load").alias("first_load"),
            F.max("arrived").alias("arrived"),
        )
    )


def health_stats_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_before: date = date(2025, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Apply new and late-arriving health records to stored daily statistics.

    The initial load of ``stats`` uses the records last modified before ``first_load_before``. Every
    run, including the first, then applies the records not yet in the ``applied`` table, regardless
    of their device timestamps. ``refresh_state`` shows how the latest refresh affected each day:
    'new', 'restated' or 'kept'.
    """
    output_dir = job_folder(spark, "health_stats_incremental_refresh", output)
    table = stats_table(spark, f"{output_dir}/stats")
    readings = health.union_readings(
        WEIGHINGS.read(spark, data_dir),
        SPANS.read(spark, data_dir),
        "row_id",
        "last_modified_time",
    ).withColumn("is_span", isnotnull("distance"))
    applied = AppendTable(spark, f"{output_dir}/applied", dict(readings.dtypes))

    def apply_batch(batch: DataFrame, load_id: int) -> None:
        # Appended records count as applied only once their load is committed to the stats table.
        applied.append(load_id, batch)
        apply_readings(table, applied.read().filter(col("load") == load_id), load_id)

    with scratch_scope():
        if table.is_new():
            is_incremental = col("last_modified_time") >= to_midnight_ms(
                first_load_before
            )
            apply_batch(readings.filter(~coalesce(is_incremental, lit(False))), 1)
        applied_keys = (
            applied.read().filter(col("load") <= table.last_load()).select(*_RECORD_KEY)
        )
        new_readings = anti_join(readings, applied_keys)
        if table.last_load() == 1 or not new_readings.isEmpty():
            apply_batch(new_readings, table.last_load() + 1)

    last_load_id = table.last_load()
    state = (
        when(col("first_load") == last_load_id, "new")
        .when(col("last_load") == last_load_id, "restated")
        .otherwise("kept")
    )
    return table.read().select(
        *HEALTH_DAY_KEY, *SUMMARY_METRICS, state.alias("refresh_state")
    )
