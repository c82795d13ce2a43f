"""Sessionize distance spans into periods of continuous activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stridebook.functions.clock import MINUTE_MS, timestamp_from_ms
from stridebook.operators.intervals import merge_intervals
from stridebook.sources.tables import SPANS

# Maximum inactivity gap within a session.
SESSION_GAP_MS = 10 * MINUTE_MS


def single_span_sessions(spans: DataFrame) -> DataFrame:
    """Create one session per span, dropping spans with invalid timestamps or negative duration."""
    valid_spans = SPANS.with_sound_clocks(spans).filter("start_time <= end_time")
    return valid_spans.select(
        "athlete_id",
        col("start_time").alias("start"),
        col("end_time").alias("end"),
        lit(1).cast("long").alias("span_count"),
        "distance",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each athlete's sessions that are at most ``SESSION_GAP_MS`` apart.

    The merge is associative, so merging subsets first gives the same result.
    """
    return merge_intervals(
        sessions, "athlete_id", SESSION_GAP_MS, ["span_count", "distance"]
    )


def with_session_timestamps(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the session output columns, converting start and end to UTC timestamps."""
    return sessions.select(
        "athlete_id",
        timestamp_from_ms(col("start")).alias("session_start"),
        timestamp_from_ms(col("end")).alias("session_end"),
        "span_count",
        "distance",
        *extra_cols,
    )
