"""Deduplicate distance spans, resolve their overlaps and reconcile them against runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from stridebook.functions.clock import US_PER_MS
from stridebook.functions.values import positive, sum_or_zero
from stridebook.operators import activities
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.overlaps import aggregate_overlaps
from stridebook.operators.precedence import resolve_by_precedence
from stridebook.operators.sweeps import sample_split_points
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources.tables import ACTIVITIES, SOURCE_APPS, SPANS

_SPAN_DEDUP_KEY = ["athlete_id", "app_info_id", "start_time", "end_time", "distance"]
_PRECEDENCE_ORDER = [("app_priority", "ascending"), ("row_id", "descending")]


def deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep the last modified record of each duplicate group, with the group size as ``copies``.

    Records with a null start or end time are never treated as duplicates.
    """
    null_time_key = when(isnull("start_time") | isnull("end_time"), col("row_id"))
    latest_record = F.max(struct("last_modified_time", "row_id", SPANS.local_time))
    return (
        spans.groupBy(*_SPAN_DEDUP_KEY, null_time_key)
        .agg(latest_record.alias("kept"), count("*").alias("copies"))
        .select(
            "athlete_id",
            "kept.row_id",
            "app_info_id",
            "start_time",
            "end_time",
            f"kept.{SPANS.local_time}",
            "distance",
            "copies",
        )
    )


def distance_record_dedupe(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate spans that an app stored more than once, which daily totals would double count.

    Writes the deduplicated table as ``records``.
    """
    folder = job_folder(spark, "distance_record_dedupe", output)
    return write_table(
        deduplicate_spans(SPANS.read(spark, data_dir)), f"{folder}/records"
    )


def _positive_length_intervals(spans: DataFrame) -> DataFrame:
    """Return spans of positive duration as intervals from ``start`` to ``end`` in milliseconds."""
    intervals = SPANS.with_sound_clocks(spans).filter("start_time < end_time")
    return intervals.withColumnsRenamed({"start_time": "start", "end_time": "end"})


def find_unresolvable_spans(spans: DataFrame) -> DataFrame:
    """Return spans that ``resolve_overlaps`` excludes for lacking a valid duration or distance."""
    is_valid = expr("start_time < end_time AND distance >= 0")
    return SPANS.with_sound_clocks(spans).filter(~coalesce(is_valid, lit(False)))


def resolve_overlaps(spans: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute raw and resolved daily metres, assigning overlaps to the highest-precedence span."""
    valid_spans = SPANS.dated(_positive_length_intervals(spans).filter("distance >= 0"))
    duration = col("end") - col("start")
    # Among spans with the same interval and priority, only the highest row id can take precedence.
    candidates = (
        valid_spans.join(apps, "app_info_id", "left")
        .groupBy("athlete_id", "start", "end", "app_priority")
        .agg(
            F.max("row_id").alias("row_id"),
            max_by("local_date", "row_id").alias("local_date"),
            max_by(col("distance") / duration, "row_id").alias("rate"),
        )
    )
    segment_ms = col("high") - col("low")
    split_points = sample_split_points(valid_spans, "athlete_id")
    segments = resolve_by_precedence(
        candidates, "athlete_id", _PRECEDENCE_ORDER, split_points
    ).select(
        *HEALTH_DAY_KEY,
        segment_ms.alias("won_ms"),
        (segment_ms * col("rate")).alias("won_metres"),
    )

    raw_distance = F.sum("distance")
    covered_ms = sum_or_zero("won_ms")
    # Use the raw total on days without overlaps to avoid rounding error from summing segments.
    resolved_distance = when(covered_ms == F.sum("length"), raw_distance).otherwise(
        least(raw_distance, sum_or_zero("won_metres"))
    )
    return (
        union_by_name(
            [
                valid_spans.select(
                    *HEALTH_DAY_KEY, "distance", duration.alias("length")
                ),
                segments,
            ]
        )
        .groupBy(*HEALTH_DAY_KEY)
        .agg(
            raw_distance.alias("raw_distance"),
            resolved_distance.alias("resolved_distance"),
            covered_ms.alias("covered_ms"),
        )
    )


def overlap_resolved_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance without double counting intervals recorded by both phone and watch.

    The app with the lowest priority number takes precedence; ties go to the highest row id.
    """
    return resolve_overlaps(
        SPANS.read(spark, data_dir), SOURCE_APPS.read(spark, data_dir)
    )


def reconcile_runs(latest_activities: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each run of positive duration to the span distance recorded during it, in metres."""
    runs = activities.with_period(latest_activities.filter("is_run")).select(
        "athlete_id", "activity_id", "start", "end", col("distance").alias("run_metres")
    )
    bounds_us = {name: col(name) * US_PER_MS for name in ("start", "end")}
    intervals = (
        _positive_length_intervals(spans)
        .filter("distance IS NOT NULL")
        .withColumns(bounds_us)
    )
    runs = materialize(runs)
    totals = aggregate_overlaps(runs, intervals, "athlete_id", "distance")
    health_metres = when(col("overlaps") > 0, col("inside"))
    return skew_join(
        runs, totals, ["athlete_id", "start", "end"], spread_by="activity_id"
    ).select(
        "athlete_id",
        "activity_id",
        "run_metres",
        health_metres.alias("health_metres"),
        col("overlaps").alias("span_count"),
        (health_metres / positive(col("run_metres"))).alias("ratio"),
    )


def run_distance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's distance with the distance the phone recorded over the same interval."""
    latest_activities = activities.get_latest_activities(
        ACTIVITIES.read(spark, data_dir)
    )
    return reconcile_runs(latest_activities, SPANS.read(spark, data_dir))
