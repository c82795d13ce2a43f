"""Tests for the training log's business rules, on a two-week dataset verifiable by hand."""

import csv
import json
from datetime import date, timedelta

import pytest

from stridebook.plans.log.backfill import training_log_backfill
from stridebook.plans.log.health import health_daily_stats
from stridebook.plans.log.runs import run_log
from stridebook.plans.log.stages import sort_by_date
from stridebook.plans.log.training import (
    log_overwrite,
    recent_training_log,
    training_log,
)
from stridebook.sinks import tables as table_sink
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.stops import get_file_mtimes, stopped_before
from tests.support.tables import (
    make_activity,
    make_distance_record,
    make_weight_record,
    write_tables,
)

AS_OF = date(2025, 1, 7)
EXPECTED_FULL_LOG = [
    (1, date(2024, 12, 28), None, 177.47191, 0.621371, None, None, None, None),
    (1, date(2024, 12, 29), None, None, 1.242742, None, None, None, None),
    (1, date(2024, 12, 30), None, None, 1.864113, None, None, None, None),
    (1, date(2024, 12, 31), 101, None, 2.485484, None, 1.0, 10.0, 10.0),
    (1, date(2025, 1, 1), None, None, 3.106855, None, None, None, None),
    (1, date(2025, 1, 2), 102, None, 3.728226, None, 2.0, 18.0, 9.0),
    (1, date(2025, 1, 2), 103, None, 3.728226, None, 1.0, 8.0, 8.0),
    (1, date(2025, 1, 3), 104, None, None, None, 0.0, 5.0, 0.0),
    (1, date(2025, 1, 4), None, None, 4.349597, 17.398388, None, None, None),
    (1, date(2025, 1, 5), None, None, 0.0, 16.777017, None, None, None),
    (1, date(2025, 1, 6), None, 174.16498, None, None, None, None, None),
    (1, date(2025, 1, 7), None, None, 4.970968, None, None, None, None),
    (2, date(2025, 1, 1), None, None, 0.3106855, None, None, None, None),
]


@pytest.fixture(scope="module")
def fortnight(tmp_path_factory):
    activities = [
        make_activity(101, "2024-12-31 18:00", 1609.34, 600),
        make_activity(102, "2025-01-02 07:00", 3218.68, 1080),
        make_activity(103, "2025-01-02 18:00", 1609.34, 480),
        make_activity(104, "2025-01-03 07:00", 0, 300),
        make_activity(105, "2025-01-04 07:00", 20000, 3600, "Ride"),
        make_activity(106, "2025-01-05 07:00", 5000, 1500, "VirtualRun"),
        make_activity(107, "2025-01-09 07:00", 5000, 1500),
        make_activity(201, "2025-01-01 07:00", 10000, 1800, "Ride", athlete_id=2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("fortnight"),
        weight_record_table=[
            make_weight_record(1, "2024-12-28 07:00", 80000),
            make_weight_record(2, "2024-12-28 21:00", 81000),
            make_weight_record(3, "2025-01-01 07:00", None),
            make_weight_record(4, "2025-01-06 07:00", 79000),
            make_weight_record(5, None, 70000),
            make_weight_record(6, None, 70000, local_date_time=2**63 - 1),
        ],
        distance_record_table=[
            make_distance_record(1, "2024-12-28 09:00", 1000),
            make_distance_record(2, "2024-12-29 09:00", 2000),
            make_distance_record(3, "2024-12-30 09:00", 1500),
            make_distance_record(4, "2024-12-30 09:00", 1500),
            make_distance_record(5, "2024-12-31 23:50", 4000),
            make_distance_record(6, "2025-01-01 09:00", 5000),
            make_distance_record(7, "2025-01-02 09:00", 6000),
            make_distance_record(8, "2025-01-04 09:00", 7000),
            make_distance_record(9, "2025-01-05 09:00", float("nan")),
            make_distance_record(10, "2025-01-07 09:00", 8000),
            make_distance_record(11, None, 9999),
            make_distance_record(1, "2025-01-01 09:00", 500, athlete_id=2),
        ],
        activities=[
            row | {"start_date": row["start_date"] + timedelta(hours=8)}
            for row in activities
        ],
    )


def read_csv_rows(csv_dir) -> list[list[str]]:
    """Return the header followed by the data rows of every CSV file, in filename order."""
    parts = [
        list(csv.reader(p.read_text().splitlines()))
        for p in sorted(csv_dir.glob("*.csv"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_full_log_matches_expected_rows_in_order(spark, fortnight):
    log_rows = collect_rows(
        sort_by_date(spark, fortnight, as_of=AS_OF).drop("log_position")
    )
    assert [row[:3] for row in log_rows] == [row[:3] for row in EXPECTED_FULL_LOG]
    assert_same_rows(log_rows, EXPECTED_FULL_LOG)


def test_rolling_sum_spans_seven_rows_not_seven_days(spark, fortnight):
    sums_df = (
        health_daily_stats(spark, fortnight)
        .select("local_date", "distance_km_7d_sum")
        .dropna()
    )
    assert_same_rows(sums_df, [(date(2025, 1, 4), 28.0), (date(2025, 1, 5), 27.0)])


def test_cutoff_is_applied_last_and_rerun_leaves_no_stale_rows(
    spark, fortnight, tmp_path
):
    training_log(spark, fortnight, since=date(2024, 1, 1), output=str(tmp_path))
    log_df = training_log(spark, fortnight, as_of=AS_OF, output=str(tmp_path))
    assert_same_rows(log_df, EXPECTED_FULL_LOG[4:])


@pytest.mark.parametrize(
    ("as_of", "limit", "runs"),
    [
        (AS_OF, 3, [104]),
        (AS_OF, 2, []),
        (AS_OF, 0, []),
        (date(2025, 1, 9), 1, [107]),
        (AS_OF, 5000, [101, 102, 103, 104]),
    ],
)
def test_non_run_activities_count_toward_limit(spark, fortnight, as_of, limit, runs):
    log_df = run_log(spark, fortnight, as_of=as_of, limit=limit)
    assert sorted(row.activity_id for row in log_df.collect()) == runs
    assert log_df.columns[3:] == [
        "distance_miles",
        "moving_time_minutes",
        "minutes_per_mile",
    ]


def test_log_without_runs_preserves_schema(spark, fortnight):
    assert (
        training_log(spark, fortnight, limit=0).dtypes
        == training_log(spark, fortnight).dtypes
    )


def test_report_row_limit_can_split_day_with_two_runs(spark, fortnight, tmp_path):
    recent_df = recent_training_log(
        spark, fortnight, as_of=AS_OF, rows=6, output=str(tmp_path)
    )
    assert_same_rows(recent_df, EXPECTED_FULL_LOG[6:])
    _, *lines = read_csv_rows(tmp_path / "report")
    assert lines[0] == [
        "1",
        "2025-01-02",
        "103",
        "NaN",
        "3.7",
        "NaN",
        "1.0",
        "8.0",
        "8.0",
    ]
    assert [line[1] for line in lines] == [
        row[1].isoformat() for row in EXPECTED_FULL_LOG[6:]
    ]


@pytest.mark.parametrize("option", ["rows", "limit"])
def test_rejects_negative_counts(spark, fortnight, option):
    with pytest.raises(ValueError, match="negative"):
        recent_training_log(spark, fortnight, **{option: -1})


def test_log_overwrite_writes_csv_export_and_row_count(spark, fortnight, tmp_path):
    log_overwrite(spark, fortnight, as_of=AS_OF, output=str(tmp_path))
    header, *lines = read_csv_rows(tmp_path / "export")
    assert header[0] == "date"
    assert ["2025-01-03", "1", "4", "", "", "", "0.0", "5.0", "0.0"] in lines
    assert (
        len(lines)
        == json.loads((tmp_path / "export" / "_ROWS_WRITTEN").read_text())
        == 9
    )


def test_backfill_resumes_without_rewriting_completed_partitions(
    spark, awkward_data, tmp_path
):
    with stopped_before(table_sink, "2025-02-01/_FINISHED"):
        training_log_backfill(spark, awkward_data, output=str(tmp_path))
    december_mtimes = get_file_mtimes(tmp_path / "log" / "month_start=2024-12-01")

    log_df = training_log_backfill(spark, awkward_data, output=str(tmp_path))
    assert_same_rows(
        log_df.drop("month_start"), query(awkward_data, "FROM unlimited_log")
    )
    assert (
        december_mtimes
        and get_file_mtimes(tmp_path / "log" / "month_start=2024-12-01")
        == december_mtimes
    )


def test_backfill_rebuilds_only_requested_months(
    spark, awkward_data, fortnight, tmp_path
):
    training_log_backfill(spark, awkward_data, output=str(tmp_path))
    log_df = training_log_backfill(
        spark,
        fortnight,
        first_month=date(2025, 1, 15),
        last_month=date(2025, 2, 1),
        rebuild=True,
        output=str(tmp_path),
    )
    unchanged_rows = query(
        awkward_data, "FROM unlimited_log WHERE month(date) NOT IN (1, 2)"
    )
    rebuilt_rows = query(fortnight, "FROM unlimited_log WHERE month(date) = 1")
    assert_same_rows(log_df.drop("month_start"), unchanged_rows + rebuilt_rows)
