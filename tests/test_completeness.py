"""Test the jobs that detect missing or late-arriving training log data and recover it."""

from datetime import date

import pytest

from stridebook.operators.differences import diff_by_key
from stridebook.operators.log import LOG_METRICS
from stridebook.plans.ingest.outages import fetch_outages
from stridebook.plans.ingest.recovery import export_record_recovery
from stridebook.plans.log.training import build_log
from stridebook.plans.quality.completeness import (
    activity_limit_losses,
    training_log_restatements,
)
from stridebook.plans.quality.corrected import corrected_training_log
from stridebook.plans.quality.feed import feed_reconciliation
from stridebook.sources.tables import ACTIVITIES, SPANS, WEIGHINGS
from tests.support import tables
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import (
    make_activity,
    at,
    make_drive_file,
    read_input_rows,
    ms,
    page,
    make_distance_record,
    write_tables,
)


def test_diff_matches_null_keys_and_ignores_rounding_errors(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, miles double")

    inf = float("inf")
    old_df = make_df((None, 0.3), (1, None), (2, None), (3, inf), (4, inf), (5, None))
    new_df = make_df(
        (None, 0.1 + 0.2), (1, None), (2, 0.0), (3, inf), (4, 1.0), (6, 1.0)
    )
    assert_same_rows(
        diff_by_key(old_df, new_df, ["id"], ["miles"]),
        [
            (2, "update", "miles"),
            (4, "update", "miles"),
            (5, "delete", ""),
            (6, "insert", "miles"),
        ],
    )


def test_restatements_match_diff_of_log_snapshots(spark, data_dir, tmp_path):
    def query_log(input_dir):
        rows = query(
            input_dir,
            "FROM limited_log WHERE date BETWEEN '2025-01-01' AND '2025-03-31'",
        )
        return {row[:3]: row[3:] for row in rows}

    def arrived_before_cutoff(row):
        return (ms(row.get("fetched_at")) or row["last_modified_time"] or 0) < ms(
            "2025-04-01"
        )

    on_time_rows = {
        table.name: list(
            filter(arrived_before_cutoff, read_input_rows(data_dir, table))
        )
        for table in (WEIGHINGS, SPANS, ACTIVITIES)
    }
    old_log = query_log(write_tables(tmp_path, **on_time_rows))
    new_log = query_log(data_dir)
    expected = []
    for key in old_log | new_log:
        metric_pairs = zip(
            LOG_METRICS, old_log.get(key, [None] * 6), new_log.get(key, [None] * 6)
        )
        changed_metrics = [
            name
            for name, old, new in metric_pairs
            if old != pytest.approx(new, abs=1e-9)
        ]
        change_kind = (
            "insert"
            if key not in old_log
            else "delete" if key not in new_log else "update"
        )
        if changed_metrics or change_kind != "update":
            expected.append((*key, change_kind, ",".join(changed_metrics)))
    assert_same_rows(training_log_restatements(spark, data_dir), expected)


def test_required_limit_is_minimum_that_retains_all_runs(spark, tmp_path):
    activity_types = ["Ride", "Run", "Ride", "Run", "Ride", "Run"]
    rows = [
        make_activity(n, f"2025-01-0{n}", 1609.34, 600, kind)
        for n, kind in enumerate(activity_types, 1)
    ]
    data_dir = write_tables(tmp_path, activities=rows)
    losses_df = activity_limit_losses(spark, data_dir, limit=2)
    assert_same_rows(losses_df, [(1, 2, 2.0, date(2025, 1, 2), date(2025, 1, 4), 5)])
    assert [build_log(spark, data_dir, limit=limit).count() for limit in (4, 5)] == [
        2,
        3,
    ]


def test_outage_ends_at_first_fully_successful_fetch(spark, tmp_path):
    responses = [
        (1, 503),
        (2, 200),
        (3, 401),
        (4, 200),
        (4, 429),
        (5, 200),
        (6, 200),
        (7, 401),
    ]
    pages = [
        page(page_id, [], status=status, fetched=f"2025-01-0{day}")
        for page_id, (day, status) in enumerate(responses)
    ]
    day = {n: at(f"2025-01-0{n}") for n in range(1, 8)}
    assert_same_rows(
        fetch_outages(spark, write_tables(tmp_path, activity_pages=pages * 2)),
        [
            (1, None, day[1], day[1], day[2], 1, 0),
            (1, day[2], day[3], day[4], day[5], 2, 1),
            (1, day[6], day[7], day[7], None, 1, 1),
        ],
    )


def test_recovers_expired_records_but_not_deleted_records(spark, tmp_path):
    records = {n: make_distance_record(n, f"2025-01-0{n}", 100.0) for n in range(1, 7)}
    updated_record = records[3] | {"distance": 300.0}
    snapshots = [
        [records[1], records[2], records[3]],
        [records[1], updated_record, records[4], records[5]],
        [records[4], records[6]],
    ]
    files = [
        make_drive_file(f"dump-{n}", tables.export(spans=rows))
        for n, rows in enumerate(snapshots)
    ]
    data_dir = write_tables(
        tmp_path, drive_files=[*files, make_drive_file("dump-9", None)]
    )
    assert_same_rows(
        export_record_recovery(spark, data_dir).select(
            "row_id", "value", "is_recovered"
        ),
        [(1, 100.0, True), (3, 300.0, True), (4, 100.0, False), (6, 100.0, False)],
    )


def test_deleted_first_weight_record_is_not_recovered_when_older_spans_remain(
    spark, tmp_path
):
    spans = [make_distance_record(1, "2025-01-01", 100.0)]
    mistyped_record = tables.make_weight_record(1, "2025-01-02", 700_000.0)
    valid_record = tables.make_weight_record(2, "2025-01-03", 7e4)
    files = [
        make_drive_file("dump-1", tables.export([mistyped_record], spans)),
        make_drive_file("dump-2", tables.export([valid_record], spans)),
    ]
    recovered_df = export_record_recovery(
        spark, write_tables(tmp_path, drive_files=files)
    )
    assert_same_rows(recovered_df.select("value"), [(100.0,), (7e4,)])


def test_corrected_log_matches_baseline_without_duplicates_or_typos(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        weight_record_table=[
            tables.make_weight_record(1, "2025-01-01", None),
            tables.make_weight_record(2, "2025-01-02", 7e4),
        ],
        distance_record_table=[
            make_distance_record(1, "2025-01-02", 100.0, start_time=None),
            make_distance_record(2, "2025-01-03", 200.0, minutes=0),
            make_distance_record(3, "2025-01-04", None),
            make_distance_record(4, "2025-01-05", -1.0),
            make_distance_record(5, "2025-01-05 12:00", 300.0),
        ],
        activities=[
            make_activity(1, "2025-01-06", 5000.0, 1500, start_date_local=None),
            make_activity(2, "2025-01-06", 5000.0, 1500),
        ],
    )
    baseline_rows = collect_rows(build_log(spark, data_dir))
    assert len(baseline_rows) == 6
    assert_same_rows(corrected_training_log(spark, data_dir), baseline_rows)


def test_reconciliation_uses_feed_only_where_complete_and_newer(spark, tmp_path):
    def make_stored_activity(activity_id, day, fetched_at="2025-02-01"):
        overrides = {"athlete_id": activity_id // 10, "fetched_at": at(fetched_at)}
        return make_activity(activity_id, f"2025-01-{day}", 5000.0, 1500, **overrides)

    def make_feed_item(activity_id, day, distance=5000.0):
        start_dates = dict.fromkeys(
            ["start_date", "start_date_local"], f"2025-01-{day}T00:00:00Z"
        )
        return {
            "id": activity_id,
            "type": "Run",
            "distance": distance,
            "moving_time": 1500,
            **start_dates,
        }

    pages = [
        page(
            1,
            [
                make_feed_item(10, 10, 4000.0),
                make_feed_item(11, 20, 4000.0),
                make_feed_item(12, 12),
            ],
        ),
        page(2, [make_feed_item(20, 10), make_feed_item(21, 20)], athlete_id=2),
        page(3, "slow down", athlete_id=2, status=429) | {"page_no": 2},
    ]
    rows = [
        make_stored_activity(10, 10),
        make_stored_activity(11, 20, fetched_at="2025-03-02"),
        make_stored_activity(13, 15),
        make_stored_activity(14, 15, fetched_at="2025-03-02"),
        make_stored_activity(15, 25),
        make_stored_activity(16, "05"),
        *(
            make_stored_activity(activity_id, day)
            for activity_id, day in [(20, 10), (21, 20), (22, 15)]
        ),
    ]
    changes_df = feed_reconciliation(
        spark, write_tables(tmp_path, activity_pages=pages, activities=rows)
    )
    expected = [(10, "update"), (12, "insert"), (13, "delete")]
    assert_same_rows(changes_df.select("activity_id", "change_kind"), expected)
