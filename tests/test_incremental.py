"""Test incremental loads: crash recovery, idempotency, late-arriving data and storage growth."""

from random import Random

import pytest

from stridebook.equivalents import load_sql_equivalents
from stridebook.plans.ingest.incremental import activity_incremental_load
from stridebook.plans.log.health import health_daily_stats
from stridebook.plans.log.refresh import health_stats_incremental_refresh
from stridebook.sinks import merging
from stridebook.sinks.merging import MergeTable
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import (
    make_activity,
    at,
    ms,
    make_distance_record,
    make_weight_record,
    write_tables,
)


@pytest.mark.parametrize(
    "job", [activity_incremental_load, health_stats_incremental_refresh]
)
def test_recovers_from_crashes_and_rerun_writes_nothing(
    spark, awkward_data, tmp_path, job
):
    for crash_point in ("loads/1", "segments/1", "loads/2"):
        with stopped_before(merging, crash_point):
            job(spark, awkward_data, output=str(tmp_path))
    job(spark, awkward_data, output=str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    result_df = job(spark, awkward_data, output=str(tmp_path))
    assert_matches_sql(result_df, awkward_data, load_sql_equivalents()[job.__name__])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_later_fetch_creates_new_load(spark, tmp_path):
    for fetch_date in ("2025-01-11", "2025-03-05", "2025-03-06"):
        row = make_activity(1, "2025-01-10", 5000.0, 1500, fetched_at=at(fetch_date))
        data_dir = write_tables(tmp_path / "in", activities=[row])
        result_df = activity_incremental_load(spark, data_dir, output=str(tmp_path))
    assert_same_rows(result_df.select("first_load", "last_load"), [(2, 4)])


def test_refresh_state_reflects_latest_refresh(spark, tmp_path):
    for row_id, day in enumerate(["2025-02-01", "2025-03-20", "2025-03-10"]):
        modified_time = make_distance_record(0, f"2025-0{row_id + 2}-21", 0)[
            "start_time"
        ]
        record = make_distance_record(
            row_id, day, 1.0, last_modified_time=modified_time
        )
        data_dir = write_tables(tmp_path / "in", distance_record_table=[record])
        stats_df = health_stats_incremental_refresh(
            spark, data_dir, output=str(tmp_path)
        )
    states = [row.refresh_state for row in stats_df.orderBy("local_date").collect()]
    assert states == ["kept", "new", "restated"]


def test_refresh_matches_full_rebuild_despite_device_clock_skew(spark, tmp_path):
    modified_times = [
        ms("2025-03-20"),
        ms("2099-01-01"),
        ms("2025-03-05"),
        None,
        ms("2024-01-01"),
    ]
    for row_id, modified_time in enumerate(modified_times):
        overrides = {"athlete_id": row_id % 2, "last_modified_time": modified_time}
        data_dir = write_tables(
            tmp_path / "in",
            distance_record_table=[
                make_distance_record(
                    row_id, f"2025-03-0{1 + row_id // 3}", 100.0, **overrides
                )
            ],
            weight_record_table=[
                make_weight_record(row_id + 2, "2025-03-01", 7e4 + row_id, **overrides)
            ],
        )
        stats_df = health_stats_incremental_refresh(
            spark, data_dir, output=str(tmp_path / "out")
        )
        rebuilt_df = health_daily_stats(spark, data_dir).select(*stats_df.columns[:-1])
        assert_same_rows(stats_df.drop("refresh_state"), collect_rows(rebuilt_df))


def test_merges_with_crashes_match_reference_with_bounded_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "_MOST_SEGMENTS", 3)
    rng, expected = Random(1), {}

    def open_table():
        return MergeTable(spark, str(tmp_path), {"id": "int", "value": "int"}, ["id"])

    for load_id in range(14):
        upsert_keys = rng.sample(range(12), 3) if load_id else range(2000)
        delete_keys = rng.sample(range(12), 3)
        upserts_df = spark.createDataFrame(
            [(key, load_id) for key in upsert_keys], "id int, value int"
        )
        deletes_df = spark.createDataFrame(
            [(key,) for key in delete_keys], "id int"
        ).coalesce(1)
        if load_id in (3, 6):
            with stopped_before(merging, f"loads/{load_id}"):
                open_table().merge(load_id, upserts_df, deletes_df)
            assert_same_rows(open_table().read(), expected.items())
        open_table().merge(
            load_id, upserts_df.coalesce(1), deletes_df, cursor=str(load_id)
        )
        expected = {
            k: v for k, v in expected.items() if k not in delete_keys
        } | dict.fromkeys(upsert_keys, load_id)
        assert_same_rows(open_table().read(), expected.items())
        assert_same_rows(
            open_table().last_rows(), [(key, load_id) for key in upsert_keys]
        )
    assert open_table().cursor() == "13"
    assert len(list((tmp_path / "segments").iterdir())) <= 5
