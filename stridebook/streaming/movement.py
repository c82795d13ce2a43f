"""Sessionize incoming distance spans and match them to runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_multiply

from stridebook.functions.clock import US_PER_MS, timestamp_from_ms
from stridebook.operators import activities, sessions
from stridebook.operators.frames import anti_join, semi_join, union_by_name
from stridebook.operators.intervals import join_points_to_intervals, subtract_intervals
from stridebook.operators.sessions import SESSION_GAP_MS
from stridebook.sinks.folders import job_folder
from stridebook.sinks.merging import AppendTable, MergeTable
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES, SPANS
from stridebook.streaming.runner import process_pending_batches

_SESSION_COLUMNS = {
    "athlete_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "span_count": "bigint",
    "distance": "double",
}
_MATCH_COLUMNS = {
    "athlete_id": "bigint",
    "activity_id": "bigint",
    "row_id": "bigint",
    "span_start": "timestamp_ntz",
    "distance": "double",
}
_RUN_KEY = ["athlete_id", "activity_id"]


def apply_spans(table: MergeTable, spans: DataFrame, batch_id: int) -> None:
    """Merge new spans with stored sessions within the session gap, replacing those sessions."""
    new_sessions = sessions.merge_sessions(sessions.single_span_sessions(spans))
    affected_sessions = table.read()
    if not table.is_new():
        new_sessions = materialize(new_sessions)
        time_bounds = new_sessions.groupBy("athlete_id").agg(
            (F.min("start") - SESSION_GAP_MS).alias("earliest"),
            (F.max("end") + SESSION_GAP_MS).alias("latest"),
        )
        existing_sessions = table.read(among=time_bounds.select("athlete_id")).join(
            time_bounds, "athlete_id"
        )
        affected_sessions = materialize(
            existing_sessions.filter("end >= earliest AND start <= latest")
        )
        new_sessions = sessions.merge_sessions(
            union_by_name([affected_sessions, new_sessions])
        )
    table.merge(batch_id, new_sessions, dropping=affected_sessions)


def stream_movement_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Group incoming spans into sessions of continuous movement. A late span may merge two sessions.

    Maintains ``sessions``.
    """
    output_dir = job_folder(spark, "stream_movement_sessions", output)
    table = MergeTable(
        spark, f"{output_dir}/sessions", _SESSION_COLUMNS, ["athlete_id", "start"]
    )
    spans = SPANS.stream(spark, data_dir, files_per_batch)
    spans = spans.select("athlete_id", "start_time", "end_time", "distance")
    process_pending_batches(
        spans,
        lambda batch_df, batch_id: apply_spans(table, batch_df, batch_id),
        output_dir,
    )
    return sessions.with_session_timestamps(table.read())


def _run_periods(activities_df: DataFrame) -> DataFrame:
    """Return the start and end of each fetched run."""
    return activities.with_period(activities_df.filter(activities.is_run())).select(
        *_RUN_KEY, "start", "end"
    )


def _span_starts(spans: DataFrame) -> DataFrame:
    """Return each span's start time, adding it as ``at`` in microseconds to match the run periods."""
    start_us = try_multiply("start_time", lit(US_PER_MS)).alias("at")
    return spans.select(
        "athlete_id", "row_id", start_us, "start_time", "distance"
    ).filter("at IS NOT NULL")


def _match(periods: DataFrame, spans: DataFrame) -> DataFrame:
    matched_df = join_points_to_intervals(periods, spans, "athlete_id")
    return matched_df.withColumn("span_start", timestamp_from_ms(col("start_time")))[
        [*_MATCH_COLUMNS]
    ]


def match_arrivals(
    periods_table: AppendTable,
    spans_table: AppendTable,
    batch_df: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Append the batch's run periods and spans, and return the new matches they produce.

    For a re-fetched run, only time not already covered is stored. A run's stored periods therefore
    never overlap, so matches are unique and need no shuffle to deduplicate them.
    """
    # The tables are written in roughly chronological order, so this bound lets scans skip older files.
    min_time = lit(batch_df.agg(F.min(coalesce("start", "at"))).first()[0]).cast("long")
    is_new = col("load") == batch_id
    existing_periods = periods_table.read().filter((col("end") > min_time) & ~is_new)
    new_periods = batch_df.filter("row_id IS NULL")
    covered_periods = semi_join(
        existing_periods, new_periods.select(*_RUN_KEY).distinct()
    )
    periods_table.append(
        batch_id, subtract_intervals(new_periods, covered_periods, _RUN_KEY)
    )
    spans_table.append(batch_id, batch_df.filter("row_id IS NOT NULL"))

    candidate_spans = spans_table.read().filter(col("at") >= min_time)
    matches = _match(periods_table.read().filter(is_new), candidate_spans)
    return (
        union_by_name(
            [matches, _match(existing_periods, candidate_spans.filter(is_new))]
        )
        if batch_id
        else matches
    )


def stream_run_span_match(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join incoming runs to the spans that start during them, regardless of arrival order.

    Retains ``periods`` and ``spans`` to join against later batches, and stores each match once in
    ``matches``. The result also has a row with a null span for each run that is still unmatched.
    """
    output_dir = job_folder(spark, "stream_run_span_match", output)
    runs = _run_periods(ACTIVITIES.stream(spark, data_dir, files_per_batch))
    span_starts = _span_starts(SPANS.stream(spark, data_dir, files_per_batch))
    periods_table = AppendTable(spark, f"{output_dir}/periods", dict(runs.dtypes))
    spans_table = AppendTable(spark, f"{output_dir}/spans", dict(span_starts.dtypes))
    matches_table = AppendTable(spark, f"{output_dir}/matches", _MATCH_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_table.append(
            batch_id, match_arrivals(periods_table, spans_table, batch_df, batch_id)
        )

    process_pending_batches(
        union_by_name([runs, span_starts]), process_batch, output_dir
    )
    all_runs, matched_runs = (
        table.read().select(*_RUN_KEY).distinct()
        for table in (periods_table, matches_table)
    )
    return union_by_name(
        [matches_table.read().drop("load"), anti_join(all_runs, matched_runs)]
    )
