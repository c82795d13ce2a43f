"""Tests that streaming jobs match batch results regardless of input order, batching or restarts."""

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from stridebook.catalog import get_jobs
from stridebook.equivalents import load_sql_equivalents
from stridebook.streaming.ingest import stream_export_ingest, stream_run_log
from stridebook.streaming.log import stream_health_daily_stats, stream_training_log
from stridebook.streaming.monitoring import stream_weight_alerts
from stridebook.streaming.movement import (
    stream_movement_sessions,
    stream_run_span_match,
)
from tests.support import tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    query,
    collect_rows,
)
from tests.support.stops import get_file_mtimes
from tests.support.tables import (
    make_activity,
    at,
    make_distance_record,
    make_weight_record,
    write_tables,
)
from tests.support.unpacking import (
    all_exports,
    as_input_tables,
    filter_valid_exports,
    newest,
)

STREAMING_JOBS = {
    name: job for name, job in get_jobs().items() if name.startswith("stream_")
}
MERGE_FAILURE_POINTS = ("loads/0", "segments/1", "loads/2")
APPEND_FAILURE_POINTS = ("spans/load=0", "matches/load=1", "spans/load=2")


def assert_final_result(job_name, result_df, data_dir, temp_dir):
    if job_name != "stream_export_ingest":
        assert_matches_sql(result_df, data_dir, load_sql_equivalents()[job_name])
        return
    latest_exports = newest(filter_valid_exports(all_exports(data_dir)))
    file_ids = {export.athlete_id: export.file_id for export in latest_exports}
    unpacked_dir = write_tables(temp_dir, **as_input_tables(latest_exports))
    daily_stats = query(
        unpacked_dir,
        "SELECT athlete_id, local_date, weight, distance FROM health_stats",
    )
    assert_same_rows(
        result_df, [(*row[:2], file_ids[row[0]], *row[2:]) for row in daily_stats]
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, resumes a stream and returns its sorted result."""

    def append_and_run(job, columns, **rows):
        result_df = job(
            spark, write_tables(tmp_path / "in", **rows), output=str(tmp_path / "out")
        )
        return collect_rows(result_df.select(*columns).orderBy(*columns))

    return append_and_run


def test_export_ingest(spark, data_dir, tmp_path):
    result_df = stream_export_ingest(spark, data_dir, output=str(tmp_path))
    assert_final_result(
        "stream_export_ingest", result_df, data_dir, tmp_path / "unpacked"
    )
    invalid_exports = [
        (e.file_id, e.status()) for e in all_exports(data_dir) if e.status() != "ok"
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine_df.select("file_id", "status"), invalid_exports)


def test_late_data_updates_rolling_sums_without_rewriting_files(deliver, tmp_path):
    days = [f"2024-11-0{n}" for n in range(1, 7)] + ["2025-03-01"]
    distance_records = [
        make_distance_record(n, day, 1000.0) for n, day in enumerate(days)
    ]
    job_and_columns = stream_health_daily_stats, ["local_date", "distance_km_7d_sum"]
    assert deliver(*job_and_columns, distance_record_table=distance_records)[-1][1] == 7
    first_segment_dir = tmp_path / "out" / "stats" / "segments" / "0"
    mtimes_before = get_file_mtimes(first_segment_dir)

    updated_rows = deliver(
        *job_and_columns,
        distance_record_table=[make_distance_record(9, "2025-01-01", 5000.0)],
    )
    assert [total for _, total in updated_rows[-2:]] == [11, 11]
    assert mtimes_before and get_file_mtimes(first_segment_dir) == mtimes_before


def make_athlete_inputs(athlete_id, day_offsets, uploaded="2025-03-01"):
    """Build one athlete's rows for each streaming input at the given day offsets from 2025-01-01."""
    times = {
        1000 * athlete_id + offset: at("2025-01-01 08:00") + timedelta(days=offset)
        for offset in day_offsets
    }
    distance_records = [
        make_distance_record(n, time, 900.0, athlete_id=athlete_id)
        for n, time in times.items()
    ]
    page_items = [
        {"id": n, "type": "Run", "start_date_local": t.isoformat()}
        for n, t in times.items()
    ]
    export = tables.export(spans=distance_records)
    return {
        "distance_record_table": distance_records,
        "weight_record_table": [
            make_weight_record(n, t, 7e4 + 5e3 * (n % 2), athlete_id)
            for n, t in times.items()
        ],
        "activities": [
            make_activity(n, time, 5e3, 1500, athlete_id=athlete_id)
            for n, time in times.items()
        ],
        "activity_pages": [tables.page(max(times), page_items, athlete_id)],
        "drive_files": [
            tables.make_drive_file(str(max(times)), export, athlete_id, uploaded)
        ],
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batch_writes_incrementally_and_cleans_up_scratch_dirs(
    spark, tmp_path, name
):
    def list_scratch_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("stridebook/scratch-*")
        )

    for athlete_id in range(20):
        data_dir = write_tables(
            tmp_path / "in", **make_athlete_inputs(athlete_id, range(25))
        )
    scratch_dirs_before = list_scratch_dirs()
    STREAMING_JOBS[name](spark, data_dir, output=str(tmp_path / "out"))
    mtimes_before = get_file_mtimes(tmp_path / "out").items()

    write_tables(tmp_path / "in", **make_athlete_inputs(1, [25], uploaded="2025-03-02"))
    STREAMING_JOBS[name](spark, data_dir, output=str(tmp_path / "out"))
    written_paths = [
        path for path, _ in get_file_mtimes(tmp_path / "out").items() - mtimes_before
    ]
    # The month already has 500 rows; the new batch adds only one day for one athlete.
    assert (
        0
        < sum(
            pq.read_metadata(p).num_rows
            for p in written_paths
            if p.suffix == ".parquet"
        )
        <= 4
    )
    assert list_scratch_dirs() == scratch_dirs_before


def test_record_filling_session_gap_merges_sessions(deliver):
    job_and_columns = stream_movement_sessions, ["span_count"]
    records_with_gap = [
        make_distance_record(1, "2025-01-31 23:30", 1.0, 10),
        make_distance_record(2, "2025-02-01 00:10", 1.0, 10),
    ]
    assert deliver(*job_and_columns, distance_record_table=records_with_gap) == [
        (1,),
        (1,),
    ]
    assert deliver(*job_and_columns) == [(1,), (1,)]
    assert deliver(
        *job_and_columns,
        distance_record_table=[make_distance_record(3, "2025-01-31 23:50", 1.0, 10)],
    ) == [(3,)]


def test_late_weight_record_retracts_alert(deliver):
    job_and_columns = stream_weight_alerts, ["row_id", "previous_row_id"]
    weight_records = [
        make_weight_record(1, "2024-12-01", 70_000.0),
        make_weight_record(2, "2025-02-01", 73_000.0),
    ]
    assert deliver(*job_and_columns, weight_record_table=weight_records) == [(2, 1)]
    assert deliver(*job_and_columns) == [(2, 1)]
    assert (
        deliver(
            *job_and_columns,
            weight_record_table=[make_weight_record(3, "2025-01-01", 71_500.0)],
        )
        == []
    )


def test_stale_page_does_not_restore_reclassified_run(deliver):
    def make_pages(page_id, activity_type):
        activity = {
            "id": 7,
            "type": activity_type,
            "start_date_local": "2025-01-02T07:00:00Z",
        }
        return [tables.page(page_id, [activity])]

    job_and_columns = stream_run_log, ["activity_id"]
    assert deliver(*job_and_columns, activity_pages=make_pages(1, "Run")) == [(7,)]
    assert deliver(*job_and_columns, activity_pages=make_pages(3, "Ride")) == []
    assert deliver(*job_and_columns, activity_pages=make_pages(2, "Run")) == []


def test_run_replaces_rest_day_row_until_reclassified(deliver):
    job_and_columns = stream_training_log, ["activity_id"]
    run = make_activity(7, "2025-01-02", 5000.0, 1500)
    assert deliver(
        *job_and_columns,
        distance_record_table=[make_distance_record(1, "2025-01-02", 1.0)],
    ) == [(None,)]
    assert deliver(*job_and_columns, activities=[run]) == [(7,)]
    reclassified = run | {"type": "Ride", "fetched_at": at("2025-03-01")}
    assert deliver(*job_and_columns, activities=[reclassified]) == [(None,)]


def test_first_match_replaces_unmatched_row(deliver):
    job_and_columns = stream_run_span_match, ["activity_id", "row_id"]
    assert deliver(
        *job_and_columns, activities=[make_activity(7, "2025-01-31 23:50", 1.0, 1200)]
    ) == [(7, None)]
    distance_records = [
        make_distance_record(1, "2025-02-01 00:09", 1.0),
        make_distance_record(2, "2025-02-01 00:10", 1.0),
    ]
    assert deliver(*job_and_columns, distance_record_table=distance_records) == [(7, 1)]


def test_new_file_with_old_mtime_is_ingested(spark, tmp_path):
    for row_id in (0, 1, 2):
        new_records = [make_distance_record(row_id, "2025-01-01", 1.0)]
        data_dir = write_tables(tmp_path / "in", distance_record_table=new_records)
        if row_id:
            os.utime(
                f"{data_dir}/distance_record_table.parquet/part-{row_id}.parquet",
                (1, 1),
            )
        stats_df = stream_health_daily_stats(
            spark, data_dir, output=str(tmp_path / "out")
        )
    assert_same_rows(stats_df.select("distance"), [(3.0,)])
