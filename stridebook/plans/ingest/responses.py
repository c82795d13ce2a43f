"""Validate and parse raw responses from the activity service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table, write_tables
from stridebook.sources import pages
from stridebook.sources.tables import ACTIVITY_PAGES


def page_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify each response to detect expired credentials, rate limits and malformed bodies.

    Pages that are not 'ok' are written to ``quarantine`` with their response body.
    """
    output_dir = job_folder(spark, "page_validation", output)
    id_field = {"activity_id": pages.ACTIVITY_FIELDS["activity_id"]}
    page_stats = pages.parse_pages(
        ACTIVITY_PAGES.read(spark, data_dir), id_field, _materialize_page_stats
    )
    invalid_pages = page_stats.filter("outcome != 'ok'").drop("elements", "without_id")
    write_table(invalid_pages, f"{output_dir}/quarantine")
    return page_stats.drop("response_body")


def _materialize_page_stats(parsed: DataFrame) -> DataFrame:
    is_ok = col("outcome") == "ok"
    element_count = count("place").cast("int")
    missing_id_count = count(when(isnull("activity_id"), col("place"))).cast("int")
    body = when(~is_ok, col("rejected")).alias("response_body")
    return materialize(
        parsed.groupBy("page_id", "athlete_id", "outcome", body).agg(
            when(is_ok, element_count).alias("elements"),
            when(is_ok, missing_id_count).alias("without_id"),
        )
    )


def activity_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw responses into typed records, keeping the latest for each activity.

    Writes ``activities`` and a ``quarantine`` of invalid pages and elements without an id.
    """
    output_dir = job_folder(spark, "activity_records", output)
    parsed = pages.parse_pages(ACTIVITY_PAGES.read(spark, data_dir))
    latest = pages.latest_observations(pages.activity_observations(parsed))[
        ["athlete_id", *pages.ACTIVITY_FIELDS]
    ]
    return write_tables(
        output_dir, activities=latest, quarantine=pages.rejected_records(parsed)
    )["activities"]
