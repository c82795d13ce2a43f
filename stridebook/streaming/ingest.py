"""Ingest raw uploads as they arrive: health exports and activity service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridebook.operators import activities, health
from stridebook.operators.activities import RUN_METRICS
from stridebook.operators.frames import semi_join, union_by_name
from stridebook.sinks.folders import job_folder
from stridebook.sinks.merging import AppendTable, MergeTable
from stridebook.sinks.tables import materialize
from stridebook.sources import exports, pages
from stridebook.sources.drive import all_exports, latest_file_per_athlete, spread
from stridebook.sources.pages import OBSERVATION_KEY
from stridebook.sources.tables import ACTIVITY_PAGES, DRIVE_FILES
from stridebook.streaming.runner import process_pending_batches

_DAY_COLUMNS = {
    "athlete_id": "bigint",
    "local_date": "date",
    "file_id": "string",
    "modified_time": "timestamp_ntz",
    "weight": "double",
    "distance": "double",
}
_OBSERVATION_COLUMNS = {
    "athlete_id": "bigint",
    "activity_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "page_id": "bigint",
    "place": "int",
    "start_date_local": "timestamp_ntz",
    "type": "string",
    "distance": "double",
    "moving_time": "bigint",
}
_RUN_COLUMNS = {
    "athlete_id": "bigint",
    "activity_id": "bigint",
    "date": "date",
    **dict.fromkeys(RUN_METRICS, "double"),
}


def apply_exports(
    table: MergeTable, quarantine: AppendTable, files: DataFrame, batch_id: int
) -> None:
    """Replace all daily rows of each athlete who has a newer valid export in ``files``.

    Each export also writes one row with a null date, so an empty export still supersedes older ones.
    """
    daily_df = materialize(
        health.aggregate_export_days(exports.scan_records(spread(files)))
    )
    quarantine.append(batch_id, exports.unreadable_files(daily_df))

    file_cols = ["athlete_id", "file_id", "modified_time"]
    valid_files = semi_join(
        files.select(*file_cols), exports.readable_files(daily_df).select("file_id")
    )
    current_files = (
        table.read(among=valid_files[["athlete_id"]])
        .filter("local_date IS NULL")
        .select(*file_cols)
    )
    latest_files = latest_file_per_athlete(
        union_by_name([current_files, valid_files.withColumn("arrived", lit(True))])
    )
    table.merge(
        batch_id,
        daily_df.join(latest_files.filter("arrived"), ["athlete_id", "file_id"]),
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest health exports, replacing an athlete's daily metrics when a newer valid one arrives.

    Maintains ``days``. Unreadable exports are skipped and recorded in ``quarantine``.
    """
    output_dir = job_folder(spark, "stream_export_ingest", output)
    days_table = MergeTable(spark, f"{output_dir}/days", _DAY_COLUMNS, ["athlete_id"])
    quarantine = AppendTable(spark, f"{output_dir}/quarantine", exports.STATUS_COLUMNS)
    uploads = all_exports(DRIVE_FILES.stream(spark, data_dir, files_per_batch))
    process_pending_batches(
        uploads,
        lambda batch_df, batch_id: apply_exports(
            days_table, quarantine, batch_df, batch_id
        ),
        output_dir,
    )
    return health.filter_dated_days(days_table.read(), "file_id")


def apply_observations(
    observations_table: MergeTable,
    runs_table: MergeTable,
    observations: DataFrame,
    batch_id: int,
) -> None:
    """Upsert the latest observation of each activity in the batch, then update the runs table.

    All activity types are kept; otherwise a stale, late-arriving page could restore a removed run.
    """
    existing_df = observations_table.read(
        among=observations.select(*OBSERVATION_KEY).distinct()
    )
    observations_table.merge(
        batch_id, pages.latest_observations(union_by_name([existing_df, observations]))
    )
    updated_df = observations_table.last_rows()
    runs_table.merge(
        batch_id,
        activities.with_metrics(activities.filter_runs(updated_df)),
        dropping=updated_df,
    )


def stream_run_log(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the runs table from raw responses, applying edits and type changes.

    Maintains ``sightings`` and ``runs``. Rejected records go to ``quarantine``.
    """
    output_dir = job_folder(spark, "stream_run_log", output)
    observations_table = MergeTable(
        spark, f"{output_dir}/sightings", _OBSERVATION_COLUMNS, OBSERVATION_KEY
    )
    runs_table = MergeTable(spark, f"{output_dir}/runs", _RUN_COLUMNS, OBSERVATION_KEY)
    quarantine = AppendTable(spark, f"{output_dir}/quarantine", pages.REJECT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = pages.parse_pages(batch_df, pages.LOG_FIELDS)
        quarantine.append(batch_id, pages.rejected_records(parsed_df))
        apply_observations(
            observations_table,
            runs_table,
            pages.activity_observations(parsed_df),
            batch_id,
        )

    process_pending_batches(
        ACTIVITY_PAGES.stream(spark, data_dir, files_per_batch),
        process_batch,
        output_dir,
    )
    return runs_table.read()
