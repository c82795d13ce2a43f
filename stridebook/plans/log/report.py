"""Build the combined report end to end from raw exports and responses."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridebook.defaults import AS_OF, RECENT_LOG_ACTIVITIES, REPORT_ROWS
from stridebook.operators import health
from stridebook.operators.activities import RUN_KEY
from stridebook.operators.log import LOG_METRICS, last_rows
from stridebook.operators.ranking import validate_count
from stridebook.plans.sheets.update import first_lack, input_facts, log_from_raw
from stridebook.session import run_concurrently
from stridebook.sinks.folders import job_folder
from stridebook.sinks.landing import land_files
from stridebook.sinks.reports import write_report
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources import exports, pages
from stridebook.sources.drive import current_exports, repartition_landed_files
from stridebook.sources.tables import ACTIVITY_PAGES, DRIVE_FILES


def daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    file_name: str | None = None,
    file_pattern: str = "*.zip",
    landing: str | None = None,
    rows: int = REPORT_ROWS,
    limit: int = RECENT_LOG_ACTIVITIES,
    output: str | None = None,
) -> DataFrame:
    """Report each athlete's latest daily health stats and runs from their raw export and responses.

    Uses the latest export named ``file_name`` or, if no name is given, matching ``file_pattern``.
    It is read from ``landing`` if set, otherwise first copied from shared storage to ``landing`` in
    the output directory. The run date defaults to today. Writes ``log``, a ``report`` with one
    decimal place, and ``outcomes``, which records which athletes were skipped and why.
    """
    validate_count(min(rows, limit))
    output_dir = job_folder(spark, "daily_report", output)
    files = current_exports(
        spark, data_dir, landing, file_name, None if file_name else file_pattern
    )
    file_owners = (
        [] if landing else [DRIVE_FILES.read(spark, data_dir).select("athlete_id")]
    )

    def ingest_exports() -> tuple[DataFrame, DataFrame]:
        landed = materialize(
            files if landing else land_files(files, f"{output_dir}/landing")
        )
        return landed, materialize(
            health.aggregate_export_days(
                exports.scan_records(repartition_landed_files(landed))
            )
        )

    ingest_responses = partial(pages.log_pages, ACTIVITY_PAGES.read(spark, data_dir))
    (landed, scanned), parsed = run_concurrently(
        spark, [ingest_exports, ingest_responses]
    )
    file_details = [
        landed[["athlete_id", "file_name"]],
        exports.unreadable_files(scanned).drop("status"),
    ]
    outcomes = input_facts(scanned, parsed, *file_owners, *file_details).agg(
        first_lack().otherwise("reported").alias("status"),
        *(F.max(name).alias(name) for name in ("file_name", "reason")),
    )
    reported = write_table(outcomes, f"{output_dir}/outcomes").filter(
        "status = 'reported'"
    )

    log = log_from_raw(scanned, parsed, reported, as_of or date.today(), limit)
    latest = last_rows(log, rows).join(reported, "athlete_id")
    stored = write_table(
        latest.select(*RUN_KEY, "file_name", *LOG_METRICS), f"{output_dir}/log"
    )
    write_report(stored, f"{output_dir}/report", RUN_KEY)
    return stored


def season_end_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the daily report as of the season's last day, the other jobs' default run date."""
    return daily_report(spark, data_dir, as_of=AS_OF, output=output)
