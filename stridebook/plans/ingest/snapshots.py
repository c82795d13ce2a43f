"""Derive a change data feed from consecutive full snapshots of a phone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from stridebook.operators.frames import skew_join, semi_join
from stridebook.operators.running import with_running_aggregate
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_tables
from stridebook.sources import exports
from stridebook.sources.drive import all_exports, spread
from stridebook.sources.tables import DRIVE_FILES


def pair_consecutive_files(files: DataFrame) -> DataFrame:
    """Pair each file (``later``) with the same athlete's previous file (``earlier``)."""
    order = ["modified_time", "file_id"]
    file_metadata = files.select("athlete_id", *order)
    with_previous = with_running_aggregate(
        file_metadata, "max", struct(*order), keys=["athlete_id"], order=order
    )
    return with_previous.filter("preceding IS NOT NULL").select(
        col("preceding.file_id").alias("earlier"), col("file_id").alias("later")
    )


def diff_snapshots(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the records that differ between the two files of each pair."""
    join_keys = ["athlete_id", "later", "table_name", "row_id"]
    compared_fields = struct("last_modified_time", "local_time", "value")

    def select_snapshot(file_column: str, alias: str) -> DataFrame:
        files = pairs.select(col(file_column).alias("file_id"), "later")
        joined = skew_join(records, files, ["file_id"], spread_by="row_id")
        return joined.select(*join_keys, compared_fields.alias(alias))

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        select_snapshot("earlier", "old")
        .join(select_snapshot("later", "new"), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            change_kind.alias("change_kind"),
            old["value"].alias("old_value"),
            new["value"].alias("new_value"),
        )
        .withColumnRenamed("later", "file_id")
    )


def export_snapshot_diff(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find health records inserted, updated or deleted between an athlete's consecutive exports.

    Writes ``changes``. Unreadable exports are skipped and listed in ``quarantine``.
    """
    output_dir = job_folder(spark, "export_snapshot_diff", output)
    files = all_exports(DRIVE_FILES.read(spark, data_dir))
    scan = materialize(exports.scan_records(spread(files)))

    pairs = materialize(
        pair_consecutive_files(
            semi_join(files, exports.readable_files(scan)[["file_id"]])
        )
    )
    changes = diff_snapshots(exports.measurements(scan), pairs)
    return write_tables(
        output_dir, changes=changes, quarantine=exports.unreadable_files(scan)
    )["changes"]
