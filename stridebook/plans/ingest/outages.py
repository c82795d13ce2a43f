"""Detect outages: periods in which the activity API gave no complete response for an athlete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from stridebook.operators.running import with_running_aggregate
from stridebook.sources.pages import page_outcomes
from stridebook.sources.tables import ACTIVITY_PAGES


def summarise_fetches(pages: DataFrame) -> DataFrame:
    """Flag, per athlete and fetch, if any page ``failed`` or was unauthorized (``signed_out``)."""
    outcome = col("outcome")
    return (
        page_outcomes(pages)
        .groupBy("athlete_id", "fetched_at")
        .agg(
            bool_or(outcome != "ok").alias("failed"),
            bool_or(outcome == "unauthorized").alias("signed_out"),
        )
    )


def find_outages(fetches: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failed fetches.

    Groups by the previous successful fetch, which an outage's failures and recovery fetch share.
    """
    failed = col("failed")
    fetched_at = col("fetched_at")
    failure_at = when(failed, fetched_at)
    success_at = when(~failed, fetched_at)
    return (
        with_running_aggregate(
            fetches, "max", success_at, keys=["athlete_id"], order=["fetched_at"]
        )
        .groupBy("athlete_id", col("preceding").alias("last_success"))
        .agg(
            F.min(failure_at).alias("first_failure"),
            F.max(failure_at).alias("last_failure"),
            F.max(success_at).alias("recovered_at"),
            count(failure_at).alias("failed_fetches"),
            count_if("signed_out").alias("signed_out_fetches"),
        )
        .filter("failed_fetches > 0")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each athlete's consecutive fetch failures, to identify who must reauthenticate.

    A fetch fails if any of its pages is unusable. ``recovered_at`` is null for an ongoing outage,
    and ``last_success`` is the starting point for a backfill.
    """
    return find_outages(summarise_fetches(ACTIVITY_PAGES.read(spark, data_dir)))
