"""Reconcile the activities table against the raw API responses it is loaded from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, expr, isnotnull, struct

from stridebook.operators import activities
from stridebook.operators.differences import diff_by_key
from stridebook.operators.frames import anti_join, semi_join, union_by_name
from stridebook.operators.running import with_running_aggregate
from stridebook.sinks.tables import materialize, materialize_all
from stridebook.sources import pages
from stridebook.sources.pages import OBSERVATION_KEY
from stridebook.sources.tables import ACTIVITIES, ACTIVITY_PAGES

# The fields that determine whether an activity appears in the log, and its metrics.
LOG_FIELDS = ["start_date", "start_date_local", "type", "distance", "moving_time"]

_FETCH_KEY = ["athlete_id", "fetched_at"]


def complete_fetches(responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the ``oldest`` and ``newest`` start of each fetch with no missing or invalid pages."""
    has_no_gaps = count_distinct("page_no") == F.max("page_no")
    gapless_fetches = (
        responses.groupBy(*_FETCH_KEY)
        .agg(has_no_gaps.alias("gapless"))
        .filter("gapless")
    )
    fetches = parsed.groupBy(*_FETCH_KEY).agg(
        bool_and("is_sound").alias("is_sound"),
        F.min("start_date").alias("oldest"),
        F.max("start_date").alias("newest"),
    )
    return semi_join(
        fetches.filter("is_sound AND oldest IS NOT NULL"),
        gapless_fetches.select(*_FETCH_KEY),
    )


def find_deleted_activities(unmatched: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the unmatched activities inferred to have been deleted at the source.

    Each is checked against the latest complete fetch that contains an earlier activity. That fetch
    must also contain a later activity, and be no older than the unmatched row's ``fetched_at``.
    """
    coverage = struct("fetched_at", "newest").alias("window")
    fetch_ranges = fetches.select(
        "athlete_id", col("oldest").alias("start_date"), coverage
    )
    order = ["start_date", isnotnull("window"), "activity_id"]
    with_latest_fetch = with_running_aggregate(
        union_by_name([unmatched, fetch_ranges]),
        "max",
        col("window"),
        keys=["athlete_id"],
        order=order,
    )
    return with_latest_fetch.filter(
        "start_date < preceding.newest AND fetched_at <= preceding.fetched_at"
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to bring the activities table in sync with the raw responses.

    ``change_kind`` is 'insert' for an activity that was never loaded, and 'update' where
    ``changed_columns`` differ from a response that is no older than the stored row. It is 'delete'
    for an activity missing from all responses although a complete, later fetch covers its start.
    """

    def flag_and_materialize(df: DataFrame) -> DataFrame:
        is_valid = expr("outcome = 'ok' AND rejected IS NULL")
        return materialize(df.withColumn("is_sound", is_valid).drop("rejected"))

    responses = ACTIVITY_PAGES.read(spark, data_dir)
    parsed = pages.parse_pages(responses, pages.LOG_FIELDS, flag_and_materialize)
    columns = [*_FETCH_KEY, "activity_id", *LOG_FIELDS]
    target, source, fetches = materialize_all(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir)).select(
            *columns
        ),
        pages.latest_observations(pages.activity_observations(parsed)).select(*columns),
        complete_fetches(responses, parsed),
    )
    source_timestamps = source.select(
        *OBSERVATION_KEY, col("fetched_at").alias("seen_at")
    )
    target = target.join(source_timestamps, OBSERVATION_KEY, "left")
    deleted = find_deleted_activities(target.filter("seen_at IS NULL"), fetches)
    stale_keys = target.filter("seen_at < fetched_at").select(*OBSERVATION_KEY)
    comparable = union_by_name([target.filter("seen_at >= fetched_at"), deleted])
    return diff_by_key(
        comparable, anti_join(source, stale_keys), OBSERVATION_KEY, LOG_FIELDS
    )
