"""Extreme values in one athlete's records must not fail a job or affect other athletes' rows."""

import math
from datetime import date

import pyarrow.compute as pc
import pytest

from stridebook.catalog import get_jobs
from stridebook.models.run_times import run_time_model
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_activity,
    at,
    ms,
    make_distance_record,
    write_tables,
)

VALID_ROWS = {
    "distance_record_table": [
        make_distance_record(1, "2025-03-01 23:50", 900.0),
        make_distance_record(2, "2025-03-02", 400.0),
    ],
    "activities": [make_activity(1, "2025-03-01 23:55", 1000.0, 600)],
}


@pytest.fixture(scope="module")
def with_absurd_athlete(tmp_path_factory):
    # Intentionally corrupt: timestamps at the int64 limits or decades off, and infinite distances.
    time_columns = [
        "start_time",
        "end_time",
        "local_date_time_start_time",
        "local_date_time_end_time",
    ]
    overrides = [
        {name: value}
        for name in time_columns
        for value in (-(2**63), 10**12, 2**63 - 1)
    ]
    spans = [
        make_distance_record(row_id, "2025-03-02", 5.0, athlete_id=2) | override
        for row_id, override in enumerate([*overrides, {"distance": math.inf}])
    ]
    runs = [
        make_activity(2, "2025-02-01", math.inf, 600, athlete_id=2),
        make_activity(3, "2025-02-01", 5.0, 2**63 - 1, athlete_id=2),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("absurd"), **VALID_ROWS)
    return write_tables(data_dir, distance_record_table=spans, activities=runs)


def test_model_training_handles_extreme_values(spark, with_absurd_athlete):
    (run,) = run_time_model(spark, with_absurd_athlete).collect()
    assert 0 < run.predicted_seconds < math.inf


@pytest.fixture(scope="module")
def with_endless_intervals(tmp_path_factory):
    # Intentionally corrupt: a span starting in 1970, and runs lasting 68 years and int64-max seconds.
    spans = [
        make_distance_record(1, "2025-03-01", 600.0, start_time=0),
        make_distance_record(2, "2025-03-03", 50.0),
    ]
    runs = [
        make_activity(activity_id, "2025-03-02", 100.0, 60, elapsed_time=seconds)
        for activity_id, seconds in enumerate([60, 2**31 - 1, 2**63 - 1])
    ]
    return write_tables(
        tmp_path_factory.mktemp("endless"), distance_record_table=spans, activities=runs
    )


EXPECTED_UNBOUNDED_RESULTS = {
    "movement_sessions": [
        (1, at("1970-01-01"), at("2025-03-01 00:20"), 1, 600.0, False),
        (1, at("2025-03-03"), at("2025-03-03 00:20"), 1, 50.0, True),
    ],
    "overlap_resolved_distance": [
        (1, date(2025, 3, 1), 600.0, 600.0, ms("2025-03-01 00:20")),
        (1, date(2025, 3, 3), 50.0, 50.0, 1_200_000),
    ],
    "run_distance_reconciliation": [
        (1, 0, 100.0, None, 0, None),
        *((1, run, 100.0, 50.0, 1, 0.5) for run in (1, 2)),
    ],
    "stream_run_span_match": [
        (1, 0, None, None, None),
        *((1, run, 2, at("2025-03-03"), 50.0) for run in (1, 2)),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_UNBOUNDED_RESULTS)
def test_unbounded_intervals_are_processed_normally(
    spark, with_endless_intervals, name
):
    assert_same_rows(
        get_jobs()[name](spark, with_endless_intervals),
        EXPECTED_UNBOUNDED_RESULTS[name],
    )


def test_unbounded_run_is_stored_as_single_period(
    spark, with_endless_intervals, tmp_path
):
    get_jobs()["stream_run_span_match"](
        spark, with_endless_intervals, output=str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path / "periods")).count() == 3


def test_extreme_span_distance_affects_only_overlapping_runs(spark, tmp_path):
    distances = {"08:00": 1e18, "08:10": 1234.5, "08:20": math.inf, "08:30": 0.25}
    start_times = [f"2025-03-01 {time}" for time in distances]
    data_dir = write_tables(
        tmp_path,
        distance_record_table=[
            make_distance_record(n, start_times[n], metres, 10)
            for n, metres in enumerate(distances.values())
        ],
        activities=[
            make_activity(n, time, 1000.0, 600) for n, time in enumerate(start_times)
        ],
    )
    result_df = get_jobs()["run_distance_reconciliation"](spark, data_dir)
    assert_same_rows(
        result_df.select("activity_id", "health_metres"), enumerate(distances.values())
    )
