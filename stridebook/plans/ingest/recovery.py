"""Recover records from older exports that a phone has since purged.

Some phones retain only the last few weeks, so a log built from the latest export alone loses a day
for each one it gains. A union of all exports would instead restore records that athletes deleted.
The two cases can be distinguished: when a phone purges an expired record, no older records remain
in any of its tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col

from stridebook.operators.frames import skew_join, semi_join
from stridebook.operators.ranking import top_n_per_group
from stridebook.operators.running import with_row_number, with_running_aggregate
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_tables
from stridebook.sources import exports
from stridebook.sources.drive import all_exports, newest_first, spread
from stridebook.sources.tables import DRIVE_FILES


def get_surviving_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest version of each record, excluding deleted records.

    A record counts as deleted if a later export in ``files`` covers its timestamp but omits it.
    """
    file_metadata = files.select("athlete_id", "file_id", "modified_time")
    ranked_files = with_row_number(
        file_metadata, "recency", keys=["athlete_id"], order=newest_first()
    )
    min_times = (
        records.groupBy("athlete_id", "file_id")
        .agg(F.min("local_time").alias("reach"))
        .join(ranked_files.select("file_id", "recency"), "file_id")
    )
    snapshots = with_running_aggregate(
        min_times, "min", col("reach"), keys=["athlete_id"], order=["recency"]
    )

    log_records = records.filter(
        col("table_name").isin([table.name for table in exports.LOG_TABLES])
    )
    versions = skew_join(
        log_records, snapshots, ["athlete_id", "file_id"], spread_by="row_id"
    )
    later_exports_min_time = col("preceding")
    return (
        top_n_per_group(
            versions, ["athlete_id", "table_name", "row_id"], [asc("recency")]
        )
        .filter(
            later_exports_min_time.isNull()
            | (col("local_time") < later_exports_min_time)
        )
        .select(*records.columns, (col("recency") > 1).alias("is_recovered"))
    )


def export_record_recovery(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild each athlete's full history of weight records and spans from all their exports.

    Returns the records of the latest readable export, plus expired records that the phone has
    purged, flagged ``is_recovered``. Writes ``records`` and a ``quarantine`` of unreadable exports.
    """
    output_dir = job_folder(spark, "export_record_recovery", output)
    files = all_exports(DRIVE_FILES.read(spark, data_dir))
    scan = materialize(exports.scan_all_records(spread(files)))
    readable = semi_join(files, exports.readable_files(scan).select("file_id"))
    records = get_surviving_records(exports.measurements(scan), readable)
    return write_tables(
        output_dir, records=records, quarantine=exports.unreadable_files(scan)
    )["records"]
