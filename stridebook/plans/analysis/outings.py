"""Sessionize distance spans and flag the sessions that the athlete logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stridebook.functions.clock import US_PER_MS
from stridebook.operators import activities, sessions
from stridebook.operators.intervals import with_latest_ending_interval
from stridebook.sources.tables import ACTIVITIES, SPANS


def mark_logged(
    sessions_df: DataFrame, latest_activities: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Add ``is_logged``: whether a session overlaps or touches one of the athlete's activities.

    Pass the ``spans`` that the sessions were merged from to avoid recomputing the sessions.
    """
    periods = activities.with_period(latest_activities).select(
        "athlete_id", "start", "end"
    )
    end_us = col("end") * US_PER_MS
    joined = with_latest_ending_interval(
        sessions_df, end_us, periods, "athlete_id", "start", placed_like=spans
    )
    is_logged = coalesce(col("reach.end") >= col("start") * US_PER_MS, lit(False))
    return joined.select(*sessions_df.columns, is_logged.alias("is_logged"))


def movement_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge distance spans into continuous sessions and flag those with a logged activity."""
    spans = sessions.single_span_sessions(SPANS.read(spark, data_dir))
    sessions_df = sessions.merge_sessions(spans)
    latest_activities = activities.get_latest_activities(
        ACTIVITIES.read(spark, data_dir)
    )
    return sessions.with_session_timestamps(
        mark_logged(sessions_df, latest_activities, spans), "is_logged"
    )
