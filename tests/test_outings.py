"""Test sessionization of spans and activities with nulls, duplicates and extreme timestamps."""

from stridebook.plans.analysis.outings import movement_sessions
from tests.support.compare import assert_same_rows
from tests.support.tables import make_activity, at, make_distance_record, write_tables


def test_handles_nulls_duplicates_and_extreme_timestamps(
    spark, many_partitions, tmp_path
):
    spans = [
        *[make_distance_record(1, "2025-01-01 08:00", 100.0)] * 2,
        make_distance_record(2, "2025-01-01 08:30", float("nan")),
        make_distance_record(3, "2025-01-01 09:00:00.001", None, minutes=0),
        make_distance_record(4, "2025-01-01 12:00", 5.0, minutes=-1),
        make_distance_record(5, None, 5.0),
        make_distance_record(6, "2025-01-01 08:00", 5.0, athlete_id=None),
        make_distance_record(1, "0001-01-01 00:00:00.001", 1.0, athlete_id=2),
        make_distance_record(2, "1969-12-31 23:55", 2.0, athlete_id=2),
        make_distance_record(3, "1970-01-01 00:25", 3.0, athlete_id=2),
        make_distance_record(4, "9999-12-31 23:39:59.999", 4.0, athlete_id=2),
    ]
    activities = [
        *[make_activity(1, "2025-01-01 08:50", 100.0, 600)] * 2,
        make_activity(2, "2025-01-01 09:00", 100.0, None),
        make_activity(3, "2025-01-01 09:00", 100.0, 60, athlete_id=None),
        make_activity(4, "1969-12-31 23:54", 100.0, 60, athlete_id=2),
    ]
    data_dir = write_tables(
        tmp_path, distance_record_table=spans, activities=activities
    )
    assert_same_rows(
        movement_sessions(spark, data_dir),
        [
            (1, at("2025-01-01 08:00"), at("2025-01-01 08:50"), 3, 200.0, True),
            (
                1,
                at("2025-01-01 09:00:00.001"),
                at("2025-01-01 09:00:00.001"),
                1,
                0.0,
                False,
            ),
            (
                2,
                at("0001-01-01 00:00:00.001"),
                at("0001-01-01 00:20:00.001"),
                1,
                1.0,
                False,
            ),
            (2, at("1969-12-31 23:55"), at("1970-01-01 00:45"), 2, 5.0, True),
            (
                2,
                at("9999-12-31 23:39:59.999"),
                at("9999-12-31 23:59:59.999"),
                1,
                4.0,
                False,
            ),
        ],
    )


def test_activities_without_spans_produce_no_sessions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, activities=[make_activity(1, "2025-01-01 08:00", 100.0, 600)]
    )
    assert movement_sessions(spark, data_dir).collect() == []
