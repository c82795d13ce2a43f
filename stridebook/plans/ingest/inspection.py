"""Validate health exports and profile their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from stridebook.defaults import EXPORT_NAME
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources import exports
from stridebook.sources.drive import (
    all_exports,
    current_exports,
    latest_exports,
    spread,
)
from stridebook.sources.tables import DRIVE_FILES


def archive_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate every uploaded health export and report why invalid ones cannot be loaded.

    ``status`` is the first of 'empty', 'bad_zip', 'no_member', 'bad_database', 'missing_table' and
    'missing_column' that applies, otherwise 'ok'. Invalid files are listed in ``quarantine``.
    """
    output_dir = job_folder(spark, "archive_validation", output)
    files = DRIVE_FILES.read(spark, data_dir)
    statuses = materialize(exports.scan_statuses(spread(all_exports(files))))
    write_table(exports.unreadable_files(statuses), f"{output_dir}/quarantine")

    latest_files = latest_exports(files).select("file_id", lit(True).alias("is_newest"))
    return statuses.join(latest_files, "file_id", "left").select(
        "file_id", "athlete_id", "status", isnotnull("is_newest").alias("is_newest")
    )


def archive_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
) -> DataFrame:
    """List the table names in each athlete's export, excluding views and indexes."""
    files = current_exports(spark, data_dir, landing, file_name)
    scan = exports.scan_tables(files)
    return exports.content_rows(scan).select("athlete_id", "table_name")


def table_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Return the row count of every table in each athlete's export.

    Unreadable exports produce no rows and are listed in ``quarantine``.
    """
    output_dir = job_folder(spark, "table_row_counts", output)
    files = current_exports(spark, data_dir, landing, file_name)
    scan = materialize(exports.scan_tables(files))
    write_table(exports.unreadable_files(scan), f"{output_dir}/quarantine")
    return exports.content_rows(scan).select("athlete_id", "table_name", "row_count")


def archive_schema_census(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
) -> DataFrame:
    """Profile tables and columns across athletes' exports to show schema drift between phones."""
    files = current_exports(spark, data_dir, landing, file_name)
    scan = exports.scan_columns(files)
    return (
        exports.content_rows(scan)
        .groupBy("table_name", "column_name", "declared_type")
        .agg(
            count("*").alias("export_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
        )
    )
