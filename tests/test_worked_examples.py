"""Small, hand-calculated test cases covering each job's ties, boundary values and null handling."""

import math
from datetime import date

import pytest

from stridebook.catalog import get_jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_activity,
    at,
    ms,
    make_distance_record,
    make_weight_record,
    write_tables,
)

MILE = 1609.34
POUND = 0.00220462
HEALTH_MILE = 0.000621371
HOUR_MS = 3_600_000


@pytest.fixture
def run_job(spark, tmp_path):
    return lambda name, **rows: get_jobs()[name](spark, write_tables(tmp_path, **rows))


def day(month_day: str) -> date:
    return date.fromisoformat(f"2025-{month_day}")


def test_marathon_readiness(run_job):
    runs = [
        make_activity(1, "2025-01-05 23:59", 30_000.0, 9000),
        make_activity(2, "2025-01-06", 21_097.5, 7200),
        make_activity(3, "2025-01-12", 4999.0, 900),
        make_activity(4, "2025-03-30 23:59", 6000.0, 1000),
        make_activity(5, "2025-03-30", 6001.0, 1000),
        make_activity(6, "2025-03-31", 30_000.0, 9000),
        make_activity(7, "2025-02-01", 3 * MILE, 1800, athlete_id=2),
        make_activity(8, "2025-02-01", math.nan, 1800, athlete_id=3),
    ]
    projected_minutes = 1000 / 60 * (42_195 / 6000) ** 1.06
    assert_same_rows(
        run_job("marathon_readiness", activities=runs),
        [
            (
                1,
                2,
                32_096.5 / MILE / 12,
                26_096.5 / MILE,
                21_097.5 / MILE,
                1,
                projected_minutes,
            ),
            (2, 1, 0.25, 3.0, 3.0, 0, None),
        ],
    )


def test_marathon_buildup(run_job):
    def make_race(activity_id, metres, seconds):
        return make_activity(
            activity_id,
            "2025-03-30",
            metres,
            seconds,
            "Run",
            activity_id,
            workout_type=1,
        )

    races = [
        make_race(1, 42_000.0, 10_800),
        make_race(2, 43_500.0, 14_399),
        make_race(3, 42_195.0, 12_000),
    ]
    training_runs = [
        make_activity(11, "2025-03-29", 1 * MILE, 600),
        make_activity(12, "2025-03-23", 8 * MILE, None),
        make_activity(13, "2025-03-22", 6 * MILE, 600),
        make_activity(14, "2024-12-08", 3 * MILE, 600),
        make_activity(15, "2024-12-07", 9 * MILE, 600),
        make_activity(16, "2025-03-25", 3 * MILE, 600, athlete_id=2),
    ]
    miles_by_week = dict.fromkeys(range(1, 17), (0.0, 0.0)) | {
        1: (4.0, 3.0),
        2: (2.0, 0.0),
        16: (1.0, 0.0),
    }
    assert_same_rows(
        run_job(
            "marathon_buildup",
            activities=[*races, make_race(4, 43_500.5, 12_000), *training_runs],
        ),
        [(3, week, 3, *miles) for week, miles in miles_by_week.items()],
    )


def test_personal_bests(run_job):
    runs = [
        make_activity(1, "2025-01-01", 4 * MILE, 2400),
        make_activity(2, "2025-01-02", 5 * MILE, 3000),
        make_activity(4, "2025-01-03", 4 * MILE, 2160),
        make_activity(3, "2025-01-03", 4 * MILE, 1920),
        make_activity(5, "2025-01-04", 4999.0, 900),
        make_activity(6, "2025-01-05", 6001.0, 1000),
        make_activity(7, "2025-01-06", 10_000.0, 6000),
    ]
    assert_same_rows(
        run_job("personal_bests", activities=runs),
        [
            (1, "5k", 1, day("01-01"), 10.0, None, False),
            (1, "5k", 3, day("01-03"), 8.0, 10.0, True),
            (1, "10k", 7, day("01-06"), 16.0934, None, True),
        ],
    )


def test_run_streaks(run_job):
    runs = [
        make_activity(1, "2025-01-31 23:59", MILE, 600),
        make_activity(2, "2025-02-01 00:00", 2 * MILE, 600),
        make_activity(3, "2025-02-01 18:00", None, 600),
        make_activity(4, "2025-02-02", MILE, 600, "run"),
        make_activity(5, "2025-02-03", math.nan, 600),
    ]
    assert_same_rows(
        run_job("run_streaks", activities=runs),
        [
            (1, day("01-31"), day("02-01"), 2, 3, 3.0, None),
            (1, *[day("02-03")] * 2, 1, 1, 0.0, 1),
        ],
    )


def test_run_weight_asof(run_job):
    weight_records = [
        make_weight_record(2, "2025-01-01", 71_000.0),
        make_weight_record(1, "2025-01-01", 70_000.0),
        make_weight_record(3, "2025-01-20", 0.0),
        make_weight_record(4, "2025-01-31 00:00:02", 72_000.0),
    ]
    start_times = ["2024-12-31", "2025-01-01", "2025-01-31", "2025-01-31 00:00:01"]
    runs = [
        make_activity(activity_id, start, MILE, 600)
        for activity_id, start in enumerate(start_times)
    ]
    runs.append(make_activity(4, "2025-02-01", MILE, 600, start_date=None))
    result_df = run_job(
        "run_weight_asof", activities=runs, weight_record_table=weight_records
    ).drop("date")
    matched_rows = [(1, 1, 2, 71_000 * POUND, 0.0), (1, 2, 2, 71_000 * POUND, 720.0)]
    assert_same_rows(
        result_df,
        [
            *matched_rows,
            *((1, activity_id, None, None, None) for activity_id in (0, 3, 4)),
        ],
    )


def test_weekly_training_summary(run_job):
    summary_df = run_job(
        "weekly_training_summary",
        activities=[
            make_activity(1, "2025-01-06", 2 * MILE, 1200),
            make_activity(2, "2025-01-12 23:59", 6 * MILE, 0),
            make_activity(3, "2025-02-03", 3 * MILE, None),
        ],
        distance_record_table=[
            make_distance_record(1, "2025-01-06", 1000.0),
            make_distance_record(2, "2025-03-10", None),
        ],
        weight_record_table=[
            make_weight_record(1, "2025-01-06", 60_000.0),
            make_weight_record(2, "2025-01-06", 70_000.0),
            make_weight_record(3, "2025-01-07", 75_000.0),
        ],
    )
    assert_same_rows(
        summary_df,
        [
            (
                1,
                day("01-06"),
                2,
                8.0,
                6.0,
                10.0,
                1000 * HEALTH_MILE,
                70_000 * POUND,
                None,
            ),
            (1, day("02-03"), 1, 3.0, 3.0, None, 0.0, None, 1.5),
            (1, day("03-10"), 0, 0.0, None, None, 0.0, None, None),
        ],
    )


def test_weekly_mileage_ranking(run_job):
    distances = [9000.0, 5000.0004, 5000.0, 4999.99, 0.0]
    runs = [
        make_activity(n, "2025-01-12", distance, 600, athlete_id=n)
        for n, distance in enumerate(distances)
    ]
    assert_same_rows(
        run_job("weekly_mileage_ranking", activities=runs).drop("run_miles"),
        [
            (day("01-06"), *ranking)
            for ranking in [
                (0, 1, 4, 1.0),
                (1, 2, 4, 0.75),
                (2, 2, 4, 0.75),
                (3, 4, 4, 0.25),
            ]
        ],
    )


def test_dst_corrected_daily_stats(run_job):
    # 04:30 UTC is 00:30 in New York during daylight saving time, but the device still recorded
    # standard time.
    dst_fields = {
        "local": "2025-03-09 23:30",
        "distance": None,
        "start_time": ms("2025-03-10 04:30"),
    }
    daily_stats_df = run_job(
        "dst_corrected_daily_stats",
        athletes=[
            {"athlete_id": 1, "time_zone": "America/New_York"},
            {"athlete_id": 2, "time_zone": "america/new_york"},
        ],
        distance_record_table=[
            make_distance_record(1, **dst_fields),
            make_distance_record(1, athlete_id=2, **dst_fields),
        ],
        weight_record_table=[
            make_weight_record(1, None, 70_000.0, time=ms("2025-03-09 04:30")),
            make_weight_record(2, "2025-03-10", 71_000.0, time=None),
            make_weight_record(3, None, 72_000.0),
        ],
    )
    assert_same_rows(
        daily_stats_df,
        [
            (1, day("03-08"), 70_000.0, None, 0),
            (1, day("03-10"), 71_000.0, 0.0, 1),
            (2, day("03-09"), None, 0.0, 0),
        ],
    )


def test_activity_cursor_misses(run_job):
    def make_fetched_activity(activity_id, start, fetch_day, **overrides):
        return make_activity(
            activity_id,
            start,
            MILE,
            600,
            fetched_at=at(f"2025-02-0{fetch_day}"),
            **overrides,
        )

    rows = [
        make_fetched_activity(1, "2025-01-10", 1),
        make_fetched_activity(2, "2025-01-05", 1),
        make_fetched_activity(3, "2025-01-10", 2),
        make_fetched_activity(1, "2025-01-20", 2),
        make_fetched_activity(4, "2025-01-19 23:59:58.5", 3),
        make_fetched_activity(5, "2025-01-01", 3, start_date=None),
    ]
    misses_df = run_job("activity_cursor_misses", activities=rows * 2)
    assert_same_rows(
        misses_df.select("activity_id", "cursor_at", "lookback_seconds"),
        [(3, at("2025-01-10"), 0), (4, at("2025-01-20"), 1)],
    )


def test_distance_record_dedupe(run_job):
    distance_records = [
        make_distance_record(1, "2025-01-01", None),
        make_distance_record(2, "2025-01-01", math.nan),
        make_distance_record(3, "2025-01-01", None, last_modified_time=None),
        make_distance_record(4, "2025-01-01", None, app_info_id=1),
        *(
            make_distance_record(row_id, "2025-01-01", 5.0, end_time=None)
            for row_id in (5, 6)
        ),
    ]
    deduplicated_df = run_job(
        "distance_record_dedupe", distance_record_table=distance_records
    )
    expected = [(2, None, 3), (4, None, 1), (5, 5.0, 1), (6, 5.0, 1)]
    assert_same_rows(deduplicated_df.select("row_id", "distance", "copies"), expected)


def test_source_freshness(run_job):
    freshness_df = run_job(
        "source_freshness",
        weight_record_table=[make_weight_record(n, "2025-03-24", None) for n in (1, 2)],
        distance_record_table=[
            make_distance_record(1, "2025-03-23 23:59", 1.0),
            make_distance_record(2, "2025-03-01", 1.0),
        ],
        steps_record_table=[make_distance_record(1, None, None)],
        activities=[make_activity(1, "2025-04-01", MILE, 600)],
    )
    assert_same_rows(
        freshness_df,
        [
            (1, "weight", day("03-24"), 7, 1, "fresh"),
            (1, "distance", day("03-23"), 8, 2, "stale"),
            *((1, name, None, None, 0, "never") for name in ("steps", "activities")),
        ],
    )


def test_stream_sync_monitor(run_job):
    noon_ms = ms("2025-01-02 12:00")
    distance_records = [
        make_distance_record(
            1,
            "2025-01-01",
            1.0,
            last_modified_time=noon_ms,
            end_time=noon_ms - 24 * HOUR_MS,
        ),
        make_distance_record(
            2,
            None,
            1.0,
            last_modified_time=noon_ms - 1,
            end_time=noon_ms - 24 * HOUR_MS - 2,
        ),
        make_distance_record(3, "2025-01-01", 1.0, last_modified_time=None),
    ]
    counts_by_window = {
        "01 12": (1, 1, 1),
        **dict.fromkeys(["01 18", "02 00", "02 06"], (2, 1, 1)),
        "02 12": (1, 0, 0),
    }
    assert_same_rows(
        run_job("stream_sync_monitor", distance_record_table=distance_records),
        [
            (at(f"2025-01-{start}:00"), None, None, *counts)
            for start, counts in counts_by_window.items()
        ],
    )


def test_sync_lag_by_app(run_job):
    lags = [*range(-1, 17), 24 * HOUR_MS, 24 * HOUR_MS + 1]
    distance_records = [
        make_distance_record(n, None, 1.0, end_time=0, last_modified_time=lag)
        for n, lag in enumerate(lags)
    ]
    assert_same_rows(
        run_job(
            "sync_lag_by_app",
            distance_record_table=[
                *distance_records,
                make_distance_record(99, None, 1.0),
            ],
        ),
        [(None, None, 20, 1, 8, 24 * HOUR_MS, 24 * HOUR_MS + 1, 24 * HOUR_MS + 1)],
    )


def test_calendar_rolling_distance(run_job):
    distance_records = [
        make_distance_record(1, "2025-01-01", 1 / HEALTH_MILE),
        make_distance_record(2, "2025-01-08", None),
    ]
    assert_same_rows(
        run_job(
            "calendar_rolling_distance", distance_record_table=distance_records
        ).drop("athlete_id"),
        [
            (day("01-01"), True, 1.0, None, None),
            *((day(f"01-0{n}"), False, 0.0, None, None) for n in range(2, 7)),
            (day("01-07"), False, 0.0, 1.0, None),
            (day("01-08"), True, 0.0, 0.0, None),
        ],
    )


def test_midnight_split_distance(run_job):
    distance_records = [
        make_distance_record(1, "2025-01-01 23:45", 400.0, 60),
        make_distance_record(2, "2025-01-02 23:40", 50.0, 20),
        make_distance_record(3, "2025-01-05 00:00", 7.0, -5),
    ]
    assert_same_rows(
        run_job("midnight_split_distance", distance_record_table=distance_records),
        [
            (1, day("01-01"), 100.0, 1),
            (1, day("01-02"), 350.0, 2),
            (1, day("01-05"), 7.0, 1),
        ],
    )


def test_weight_daily_filled(run_job):
    measurements = [("01", 149), ("01", 151), ("02", -1), ("04", 156), ("05", math.nan)]
    weight_records = [
        make_weight_record(n, f"2025-01-{day_of_month}", lbs / POUND)
        for n, (day_of_month, lbs) in enumerate(measurements)
    ]
    filled_df = run_job("weight_daily_filled", weight_record_table=weight_records)
    expected = [
        (150.0, True, 0),
        (152.0, False, 3),
        (154.0, False, 3),
        (156.0, True, 0),
    ]
    assert_same_rows(
        filled_df,
        [(1, day(f"01-0{n}"), *values) for n, values in enumerate(expected, 1)],
    )


def test_weight_outliers(run_job):
    def make_weight_series(athlete_id, middle_grams, last_day):
        series = [("01", 100.0), ("15", middle_grams), (last_day, 100.0)]
        return [
            make_weight_record(n, f"2025-01-{day_of_month}", grams, athlete_id)
            for n, (day_of_month, grams) in enumerate(series)
        ]

    weight_records = [
        *make_weight_series(1, 121.0, "29"),
        *make_weight_series(2, 120.0, "29"),
        *make_weight_series(3, 900.0, "30"),
    ]
    outliers_df = run_job("weight_outliers", weight_record_table=weight_records)
    assert_same_rows(outliers_df, [(1, 1, day("01-15"), 121.0, 100.0, 3)])


def test_daily_steps(run_job):
    step_counts = [None, 1, 2, 3, 4, 5, 100]
    step_records = [
        make_distance_record(n, f"2025-0{n + 1}-01", None, step_count=count)
        for n, count in enumerate(step_counts)
    ]
    distance_records = [
        make_distance_record(1, "2025-01-01", 9.0),
        make_distance_record(2, "2025-01-02", 9.0),
        make_distance_record(3, "2025-07-01", 80.0),
    ]
    assert_same_rows(
        run_job(
            "daily_steps",
            steps_record_table=step_records,
            distance_record_table=distance_records,
        ),
        [
            (1, day("01-01"), 0, None, 9.0, None),
            *((1, day(f"0{n + 1}-01"), n, None, None, None) for n in range(1, 6)),
            (1, day("07-01"), 100, 115, 80.0, 0.8),
        ],
    )


def test_activity_edit_history(run_job):
    distances = [None, math.nan, 5.0, None]
    fetch_times = [at(f"2025-02-0{n}") for n in range(1, 5)]
    rows = [
        make_activity(1, "2025-01-01", distance, 60, fetched_at=time)
        for distance, time in zip(distances, fetch_times)
    ]
    history_df = run_job("activity_edit_history", activities=rows * 2)
    assert_same_rows(
        history_df.select("version_no", "distance", "valid_from", "valid_to"),
        [
            (1, None, fetch_times[0], fetch_times[2]),
            (2, 5.0, fetch_times[2], fetch_times[3]),
            (3, None, fetch_times[3], None),
        ],
    )


def test_activity_type_rollup(run_job):
    rows = [
        make_activity(1, "2025-01-31", MILE, None, None),
        make_activity(2, "2025-01-01", math.nan, 60),
    ]
    month = day("01-01")
    assert_same_rows(
        run_job("activity_type_rollup", activities=rows),
        [
            ("athlete_month_type", 1, month, None, 1, 1, 1.0, 0.0),
            ("athlete_month_type", 1, month, "Run", 1, 1, 0.0, 1.0),
            ("month_type", None, month, None, 1, 1, 1.0, 0.0),
            ("month_type", None, month, "Run", 1, 1, 0.0, 1.0),
            ("athlete_month", 1, month, None, 2, 1, 1.0, 1.0),
            ("all", None, None, None, 2, 1, 1.0, 1.0),
        ],
    )


def test_training_load_curves(run_job):
    runs = [
        make_activity(1, "2025-01-01", None, 42 * 60),
        make_activity(2, "2025-01-03", None, 84 * 60),
    ]
    assert_same_rows(
        run_job("training_load_curves", activities=runs).drop(
            "athlete_id", "load_ratio"
        ),
        [
            (day("01-01"), 42.0, 1.0, 6.0),
            (day("01-02"), 0.0, 41 / 42, 36 / 7),
            (day("01-03"), 84.0, 1681 / 1764 + 2, 216 / 49 + 12),
        ],
    )


def test_mileage_weight_relation(run_job):
    mondays = ["2025-01-06", "2025-01-13", "2025-01-20", "2025-01-27", "2025-02-03"]
    # Athlete 1 loses half a pound per mile; athlete 2 has no runs.
    pounds = [160, 159, 159, 156, 154]
    miles = [2, 0, 6, 4, 50]
    weight_records = [
        make_weight_record(n, monday, pounds[n] / POUND, athlete_id)
        for athlete_id, num_weeks in [(1, 5), (2, 5), (3, 4)]
        for n, monday in enumerate(mondays[:num_weeks])
    ]
    runs = [
        make_activity(n, monday, miles[n] * MILE, 600)
        for n, monday in enumerate(mondays)
    ]
    result_df = run_job(
        "mileage_weight_relation", weight_record_table=weight_records, activities=runs
    )
    assert_same_rows(result_df, [(1, 4, -1.0, -0.5), (2, 4, None, None)])
