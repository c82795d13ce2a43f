"""Tests for spreadsheet updates from raw inputs and for the restartable daily run."""

import pytest

from stridebook.plans.sheets.importing import sheet_log_import
from stridebook.plans.sheets.upsert import sheet_upsert
from tests.support import tables
from tests.support.compare import assert_same_rows, query
from tests.support.tables import read_input_rows, read_rows, write_tables
from tests.support.unpacking import (
    all_exports,
    as_input_tables,
    filter_valid_exports,
    newest,
)

ACTIVITY_COLUMNS = "athlete_id activity_id start_date start_date_local type distance moving_time".split()


def group_rows_by_tab(rows: list[dict]) -> dict[tuple, dict[int, list]]:
    tabs = {}
    for row in rows:
        tabs.setdefault((row["file_id"], row["tab_name"]), {})[row["row_no"]] = row[
            "cells"
        ]
    return tabs


def expected_outcomes(data_dir: str) -> dict[int, tuple[str, str | None]]:
    """Return the expected status and spreadsheet ID for each athlete."""
    export_statuses = {
        export.athlete_id: export.status() for export in newest(all_exports(data_dir))
    }
    sql = """
        SELECT athlete_id, count(items) > 0,
               arg_max(file_id, (modified_time, file_id))
                   FILTER (file_name = 'Automated training log' AND mime_type LIKE '%spreadsheet')
        FROM (FROM athletes UNION ALL BY NAME FROM drive_files UNION ALL BY NAME FROM responses)
        GROUP BY athlete_id
    """
    outcomes = {}
    for athlete_id, has_feed, sheet_id in query(data_dir, sql):
        failure_flags = {
            "no_export": athlete_id not in export_statuses,
            "bad_export": export_statuses.get(athlete_id) != "ok",
            "no_feed": not has_feed,
            "no_sheet": not sheet_id,
        }
        outcomes[athlete_id] = (
            next(
                (status for status in failure_flags if failure_flags[status]), "updated"
            ),
            sheet_id,
        )
    return outcomes


def expected_log_rows(data_dir: str, temp_dir) -> list[tuple]:
    activity_rows = query(
        data_dir, f"SELECT {', '.join(ACTIVITY_COLUMNS)} FROM sighted_activities"
    )
    # Activity IDs in API responses are only unique per athlete.
    activities = [
        dict(zip(ACTIVITY_COLUMNS, row), activity_id=row[0] * 10**11 + row[1])
        for row in activity_rows
    ]
    record_tables = as_input_tables(filter_valid_exports(newest(all_exports(data_dir))))
    log_rows = query(
        write_tables(temp_dir, activities=activities, **record_tables),
        "FROM exported_log",
    )
    outcomes = expected_outcomes(data_dir)
    return [
        (athlete_id, outcomes[athlete_id][1], position + 1, day, *metrics)
        for day, athlete_id, position, *metrics in log_rows
        if outcomes[athlete_id][0] == "updated"
    ]


class ApproxNumber(float):
    """A float that compares equal to any cell whose parsed value is within tolerance."""

    def __eq__(self, cell):
        return float(cell) == pytest.approx(float(self), rel=1e-9, abs=1e-9)


def test_upsert_quarantines_cells_beyond_last_header(spark, tmp_path):
    grid = [
        ["date", "notes"],
        ["2025-01-02", "windy", "", "knee hurts"],
        ["2025-01-03", "calm", ""],
    ]
    data_dir = write_tables(
        tmp_path / "in",
        drive_files=[tables.spreadsheet("log")],
        sheet_rows=tables.make_sheet_rows("log", grid),
    )
    merged_df = sheet_upsert(spark, data_dir, output=str(tmp_path))
    assert_same_rows(
        merged_df.select("own_cells"), [(["notes=windy"],), (["notes=calm"],)]
    )
    (quarantined_row,) = read_rows(tmp_path / "quarantine")
    assert (quarantined_row["reason"], quarantined_row["cells"]) == (
        "no_header",
        grid[1],
    )


def test_import_maps_metrics_by_header_and_quarantines_unparseable_values(
    spark, tmp_path
):
    grid = [
        ["weight_lbs", "distance_miles", "Weight_lbs", "weight_lbs", "weight_lbs"],
        ["2025-01-02", "3,5", "1", "1.5e2", "2"],
        ["2025-01-02", "-0.5"],
        ["2025-01-03", "1e999", "", "07"],
        ["2025-02-30", "1"],
        ["", None],
    ]
    files = [
        tables.spreadsheet("log"),
        tables.spreadsheet("bare", 2),
        tables.make_drive_file("zip", b"", 3),
    ]
    rows = [
        *tables.make_sheet_rows("log", grid),
        *tables.make_sheet_rows("bare", grid)[1:],
    ]
    data_dir = write_tables(tmp_path / "in", drive_files=files, sheet_rows=rows)

    log_df = sheet_log_import(spark, data_dir, output=str(tmp_path))
    assert_same_rows(
        log_df.select(
            "row_no", "weight_lbs", "distance_miles_hc", "minutes_per_mile", "bad_cells"
        ),
        [(2, 150.0, None, None, 1), (3, None, -0.5, None, 0), (4, None, None, None, 2)],
    )
    assert_same_rows(
        [
            (row["row_no"], row["column_no"], row["text"])
            for row in read_rows(tmp_path / "quarantine")
        ],
        [(2, 2, "3,5"), (4, 2, "1e999"), (4, 4, "07"), (5, None, '["2025-02-30","1"]')],
    )
    assert read_rows(tmp_path / "without_sheet") == [{"athlete_id": 3}]
