"""Tests for unpacking raw uploads into the input tables read by downstream jobs."""

import json
import os
from datetime import date

from stridebook.plans.ingest.inputs import unpack_inputs
from stridebook.plans.log.training import training_log
from stridebook.sources.pages import ACTIVITY_FIELDS
from stridebook.sources.tables import ACTIVITIES, RECORD_TABLES
from tests.support import tables
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.unpacking import all_exports, filter_valid_exports, newest


def test_record_tables_contain_all_rows_from_valid_exports(spark, data_dir, tmp_path):
    table_counts = collect_rows(unpack_inputs(spark, data_dir, output=str(tmp_path)))
    for table in RECORD_TABLES:
        expected = [
            [
                (row | {"athlete_id": export.athlete_id}).get(name)
                for name in table.columns
            ]
            for export in filter_valid_exports(newest(all_exports(data_dir)))
            for row in export.rows.get(table.name, [])
        ]
        table.check(spark, f"{tmp_path}/tables")
        assert_same_rows(table.read(spark, f"{tmp_path}/tables"), expected)
        assert (
            table.name,
            len(expected),
            len({row[0] for row in expected}),
        ) in table_counts


def test_current_activities_match_latest_api_records(spark, season, tmp_path):
    unpack_inputs(spark, season, output=str(tmp_path))
    activities = tables.read_input_rows(f"{tmp_path}/tables", ACTIVITIES)
    unpacked_dir = tables.write_tables(tmp_path / "copy", activities=activities)
    columns = ", ".join(["athlete_id", *ACTIVITY_FIELDS])
    assert_same_rows(
        query(unpacked_dir, f"SELECT {columns} FROM current_activities"),
        query(season, f"SELECT {columns} FROM sighted_activities"),
    )


def test_builds_log_from_single_athlete_landing_files(spark, tmp_path):
    athlete_dir = tmp_path / "files" / "athlete_id=7"
    athlete_dir.mkdir(parents=True)
    (athlete_dir / "Health Connect.zip").write_bytes(
        tables.export(
            [tables.make_weight_record(1, "2025-01-02", 80_000.0)],
            then="ALTER TABLE weight_record_table DROP COLUMN app_info_id",
        )
    )
    start_fields = dict.fromkeys(
        ["start_date", "start_date_local"], "2025-01-02T07:00:00Z"
    )
    for mtime, moving_time in [(1000, 999), (2000, 600)]:
        run = {
            "id": 1,
            "type": "Run",
            "distance": 1609.34,
            "moving_time": moving_time,
            **start_fields,
        }
        (athlete_dir / f"{mtime}.json").write_text(json.dumps([run]))
        os.utime(athlete_dir / f"{mtime}.json", (mtime, mtime))

    unpack_inputs(
        spark,
        str(athlete_dir.parent),
        landing=str(athlete_dir.parent),
        output=str(tmp_path),
    )
    expected = [(7, date(2025, 1, 2), 1, 176.3696, None, None, 1.0, 10.0, 10.0)]
    assert_same_rows(training_log(spark, f"{tmp_path}/tables"), expected)


def test_activity_id_collision_across_athletes_preserves_both_runs(spark, tmp_path):
    start_fields = dict.fromkeys(
        ["start_date", "start_date_local"], "2025-01-02T07:00:00Z"
    )
    pages = [
        tables.page(n, [{"id": 9, "type": "Run", **start_fields}], athlete_id=n)
        for n in (1, 2)
    ]
    unpack_inputs(
        spark,
        tables.write_tables(tmp_path / "in", activity_pages=pages),
        output=str(tmp_path),
    )

    (id_mapping,) = tables.read_rows(tmp_path / "renumbered")
    assert (id_mapping["athlete_id"], id_mapping["listed_id"]) == (2, 9)
    log_df = training_log(spark, f"{tmp_path}/tables").select(
        "athlete_id", "activity_id"
    )
    assert_same_rows(log_df, [(1, 9), (2, id_mapping["activity_id"])])
