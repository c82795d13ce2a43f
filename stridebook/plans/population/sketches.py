"""Approximate aggregations using sketches that are built per task and then merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    split,
    when,
)

from stridebook.functions.clock import month_start
from stridebook.functions.units import RACE_METRES, pace
from stridebook.operators import activities
from stridebook.operators.frames import union_by_name
from stridebook.session import setting
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import write_table
from stridebook.sources.tables import ACTIVITIES, RECORD_TABLES, SPANS, STEPS

ACTIVE_PERIODS = {"active_1_day": 1, "active_7_days": 7, "active_28_days": 28}
PACE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# At most 16 KiB per sketch, with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Number of counters in the frequent-items sketch; keeps count error under 0.04 percent of all rows.
_TRACKED_WRITERS = 10_000
# Midpoint between the share that must be reported (0.2 percent) and the share that must not be.
_HEAVY_HITTER_SHARE = 0.0015
# Partial sketches are merged in two stages so that no single task has to read all of them.
_MERGE_BUCKETS = 1024


def daily_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of ``athlete_id`` per ``local_date``."""
    sketch = hll_sketch_agg("athlete_id", _HLL_PRECISION).alias("sketch")
    return records.filter("local_date IS NOT NULL").groupBy("local_date").agg(sketch)


def estimate_active_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes over the trailing windows ending on each date.

    A date may have several sketches.
    """
    day_offsets = sequence(lit(0), lit(max(ACTIVE_PERIODS.values()) - 1))
    estimates = []
    for name, window_days in ACTIVE_PERIODS.items():
        merged = hll_union_agg(when(col("age") < window_days, col("sketch")))
        estimates.append(hll_sketch_estimate(merged).alias(name))
    return (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy(date_add("local_date", "age").alias("local_date"))
        .agg(F.min("age").alias("least_age"), *estimates)
        .filter("least_age = 0")
        .drop("least_age")
    )


def approx_active_athletes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of athletes with health data per day and over trailing weeks.

    Writes one mergeable sketch per day to ``sketches``.
    """
    output_dir = job_folder(spark, "approx_active_athletes", output)
    records = union_by_name(
        table.read(spark, data_dir).select("athlete_id", table.local_date)
        for table in RECORD_TABLES
    )
    # By default Spark falls back to sort-based aggregation once a task holds 128 sketches,
    # but years of daily sketches fit easily in memory.
    with setting(
        spark, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", 4096
    ):
        sketches = write_table(daily_sketches(records), f"{output_dir}/sketches")
    return estimate_active_athletes(sketches)


def pace_quantiles(runs: DataFrame) -> DataFrame:
    """Compute approximate pace quantiles of timed runs per month and distance band."""
    metres = col("distance")
    band = (
        when(metres < RACE_METRES["10k"], "short")
        .when(metres < RACE_METRES["half"], "medium")
        .otherwise("long")
    )
    quantiles = percentile_approx(
        pace(col("moving_time"), metres),
        list(PACE_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        runs.filter(activities.is_timed())
        .groupBy(month_start("date").alias("month_start"), band.alias("band"))
        .agg(
            count("*").alias("run_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PACE_QUANTILES)
            ),
        )
    )


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of running pace across all athletes by month and run distance."""
    return pace_quantiles(activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)))


def find_heavy_writers(records: DataFrame) -> DataFrame:
    """Find heavy-hitter (athlete, app) pairs by share of rows, using a single-pass sketch."""
    writer_key = concat_ws(" ", "athlete_id", "app_info_id")
    sketch = call_function("approx_top_k_accumulate", writer_key, lit(_TRACKED_WRITERS))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(_TRACKED_WRITERS))
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / _HEAVY_HITTER_SHARE))
    )
    global_sketch = (
        records.withColumn("merger", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Without a grouping key Spark would also merge on empty partitions,
        # which this sketch does not support.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("total_rows"))
    )
    ids = split("item", " ").cast("array<bigint>")
    return (
        global_sketch.select(inline(top_k), "total_rows")
        .filter(col("count") >= col("total_rows") * _HEAVY_HITTER_SHARE)
        .select(
            get(ids, 0).alias("athlete_id"),
            get(ids, 1).alias("app_info_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def approx_heavy_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume devices in the span tables without exact counts per athlete and app.

    Reports every writer with at least 0.2 percent of all rows, and none under 0.1 percent.
    """
    return find_heavy_writers(
        union_by_name(table.read(spark, data_dir) for table in (SPANS, STEPS))
    )
