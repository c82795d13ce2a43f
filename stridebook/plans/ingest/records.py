"""Extract health records from exports into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from stridebook.defaults import EXPORT_NAME
from stridebook.plans.ingest.unload import pivot_cells
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_tables
from stridebook.sources import exports
from stridebook.sources.drive import current_exports
from stridebook.sources.tables import SPANS, WEIGHINGS, RecordTable

RECORD_KEY = ["athlete_id", "row_id"]


def archive_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
) -> DataFrame:
    """Read ``table`` from each athlete's export, or all raw weight records and spans by default."""
    files = current_exports(spark, data_dir, landing, file_name)
    if table is None:
        return exports.measurements(exports.scan_records(files))
    return pivot_cells(materialize(exports.scan_cells(files, [table])), table)


def weight_records(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Extract all weight records from each athlete's export into a typed table.

    Writes ``records`` and a ``quarantine`` of unreadable exports, with no fallback to older ones.
    """
    output_dir = job_folder(spark, "weight_records", output)
    files = current_exports(spark, data_dir, landing, file_name)
    return _write_typed(files, WEIGHINGS, output_dir)


def distance_records(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Extract all distance spans from each athlete's export into a typed table.

    Writes ``records`` and a ``quarantine`` of unreadable exports, with no fallback to older ones.
    """
    output_dir = job_folder(spark, "distance_records", output)
    files = current_exports(spark, data_dir, landing, file_name)
    return _write_typed(files, SPANS, output_dir)


def _write_typed(files: DataFrame, table: RecordTable, output_dir: str) -> DataFrame:
    scan = materialize(exports.scan_records(files, [table]))
    typed = table.with_timestamps(exports.select_table_records(scan, table))
    return write_tables(
        output_dir, records=typed, quarantine=exports.unreadable_files(scan)
    )["records"]


def merge_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert records, updating existing ones only if the incoming version is strictly newer.

    Nothing is deleted, since phones purge old records. Returns the columns of ``incoming`` plus
    ``merge_action``.
    """
    values = struct(*(name for name in incoming.columns if name not in RECORD_KEY))
    old, new = col("old"), col("new")
    is_newer = (new.last_modified_time > old.last_modified_time) | (
        old.last_modified_time.isNull() & new.last_modified_time.isNotNull()
    )
    action = when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    return (
        existing.select(*RECORD_KEY, values.alias("old"))
        .join(incoming.select(*RECORD_KEY, values.alias("new")), RECORD_KEY, "full")
        .withColumn("merge_action", action)
        .withColumn("chosen", when(col("merge_action") == "kept", old).otherwise(new))
        .select(*RECORD_KEY, "chosen.*", "merge_action")
    )


def distance_record_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Upsert the spans from each athlete's latest export into the existing spans table.

    Writes the merged ``records`` and a ``quarantine`` of unreadable exports.
    """
    output_dir = job_folder(spark, "distance_record_merge", output)
    files = current_exports(spark, data_dir, landing, file_name)
    scan = materialize(exports.scan_records(files, [SPANS]))
    merged = merge_records(
        SPANS.read(spark, data_dir), exports.select_table_records(scan, SPANS)
    )
    return write_tables(
        output_dir, records=merged, quarantine=exports.unreadable_files(scan)
    )["records"]
