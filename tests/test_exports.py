"""Test health export jobs against a reference that unpacks each export individually."""

import os
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from stridebook.plans.ingest.inspection import (
    archive_schema_census,
    archive_tables,
    archive_validation,
    table_row_counts,
)
from stridebook.plans.ingest.records import (
    archive_scan,
    distance_record_merge,
    distance_records,
    weight_records,
)
from stridebook.plans.ingest.recovery import export_record_recovery
from stridebook.plans.ingest.snapshots import export_snapshot_diff
from stridebook.plans.log.health import recent_health_stats
from stridebook.sources.tables import DRIVE_FILES, RECORD_TABLES
from tests.support import tables
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import (
    make_drive_file,
    read_input_rows,
    read_rows,
    write_tables,
)
from tests.support.unpacking import (
    DISTANCE,
    REQUIRED_COLUMNS,
    WEIGHT,
    all_exports,
    as_input_tables,
    filter_valid_exports,
    newest,
)

COMPARED_COLUMNS = {
    WEIGHT: ["last_modified_time", "local_date_time", "weight"],
    DISTANCE: ["last_modified_time", "local_date_time_start_time", "distance"],
}


def read_quarantine_statuses(output_dir) -> dict[str, str]:
    rows = read_rows(output_dir / "quarantine")
    assert all(row["reason"] for row in rows)
    return {row["file_id"]: row["status"] for row in rows}


def get_failure_statuses(exports, needed=(WEIGHT, DISTANCE)) -> dict[str, str]:
    return {e.file_id: e.status(needed) for e in exports if e.status(needed) != "ok"}


def extract_measurements(export) -> dict[tuple, tuple]:
    return {
        (table, row["row_id"]): tuple(row[name] for name in columns)
        for table, columns in COMPARED_COLUMNS.items()
        for row in export.rows[table]
    }


def test_archive_validation(spark, data_dir, tmp_path):
    exports = all_exports(data_dir)
    latest_ids = {export.file_id for export in newest(exports)}
    assert_same_rows(
        archive_validation(spark, data_dir, output=str(tmp_path)),
        [
            (e.file_id, e.athlete_id, e.status(), e.file_id in latest_ids)
            for e in exports
        ],
    )
    assert read_quarantine_statuses(tmp_path) == get_failure_statuses(exports)


def test_archive_tables_and_row_counts(spark, data_dir, tmp_path):
    exports = newest(all_exports(data_dir))
    counts = [
        (e.athlete_id, table, len(rows))
        for e in exports
        for table, rows in e.rows.items()
    ]
    assert_same_rows(table_row_counts(spark, data_dir, output=str(tmp_path)), counts)
    assert_same_rows(archive_tables(spark, data_dir), [row[:2] for row in counts])
    assert read_quarantine_statuses(tmp_path) == get_failure_statuses(
        exports, needed=()
    )


def test_schema_census(spark, data_dir):
    column_stats = defaultdict(Counter)
    for export in newest(all_exports(data_dir)):
        for table, rows in export.rows.items():
            for name, dtype in export.types[table].items():
                null_count = sum(row[name] is None for row in rows)
                column_stats[table, name, dtype].update(
                    exports=1, rows=len(rows), nulls=null_count
                )
    expected = [(*column, *counts.values()) for column, counts in column_stats.items()]
    assert_same_rows(archive_schema_census(spark, data_dir), expected)


def test_raw_scan(spark, data_dir):
    expected = [
        (export.athlete_id, export.file_id, *key, *values)
        for export in filter_valid_exports(newest(all_exports(data_dir)))
        for key, values in extract_measurements(export).items()
    ]
    assert_same_rows(archive_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "table"), [(weight_records, WEIGHT), (distance_records, DISTANCE)]
)
def test_typed_records(spark, data_dir, tmp_path, job, table):
    exports = newest(all_exports(data_dir))
    expected = [
        (export.athlete_id, *(row[name] for name in REQUIRED_COLUMNS[table]))
        for export in filter_valid_exports(exports, [table])
        for row in export.rows[table]
    ]
    df = job(spark, data_dir, output=str(tmp_path))
    assert df.columns == ["athlete_id", *REQUIRED_COLUMNS[table]]
    epoch_ms_rows = [
        (*row[:2], *map(tables.ms, row[2:-1]), row[-1]) for row in collect_rows(df)
    ]
    assert_same_rows(epoch_ms_rows, expected)
    assert read_quarantine_statuses(tmp_path) == get_failure_statuses(exports, [table])


def test_recent_health_stats(spark, data_dir, tmp_path):
    unpacked_dir = write_tables(
        tmp_path, **as_input_tables(filter_valid_exports(newest(all_exports(data_dir))))
    )
    expected_sql = """
        SELECT athlete_id, local_date, weight_lbs, distance_miles, distance_miles_7d_sum
        FROM health_stats
        QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY local_date DESC) <= 14
    """
    assert_same_rows(
        recent_health_stats(spark, data_dir), query(unpacked_dir, expected_sql)
    )


def test_recent_health_stats_with_zero_or_negative_days(spark, awkward_data):
    assert recent_health_stats(spark, awkward_data, days=0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        recent_health_stats(spark, awkward_data, days=-1)


def test_merge_upserts_distance_records(spark, data_dir):
    existing_rows = query(
        data_dir,
        f"SELECT athlete_id, {', '.join(REQUIRED_COLUMNS[DISTANCE])} FROM spans",
    )
    merged = {row[:2]: (*row, "kept") for row in existing_rows}
    for export in filter_valid_exports(newest(all_exports(data_dir)), [DISTANCE]):
        for record in export.rows[DISTANCE]:
            row = (
                export.athlete_id,
                *(record[name] for name in REQUIRED_COLUMNS[DISTANCE]),
            )
            if row[:2] not in merged:
                merged[row[:2]] = (*row, "inserted")
            elif (row[2] or 0) > (merged[row[:2]][2] or 0):
                merged[row[:2]] = (*row, "updated")
    assert_same_rows(distance_record_merge(spark, data_dir), merged.values())


def test_merge_is_idempotent(spark, awkward_data, tmp_path):
    first_result = distance_record_merge(spark, awkward_data).toArrow()
    files = read_input_rows(awkward_data, DRIVE_FILES)
    merged_dir = write_tables(
        tmp_path, drive_files=files, distance_record_table=first_result.to_pylist()
    )
    expected = [(*row[:-1], "kept") for row in collect_rows(first_result)]
    assert_same_rows(distance_record_merge(spark, merged_dir), expected)


def test_snapshot_diff(spark, data_dir, tmp_path):
    expected = []
    for earlier, later in pairwise(
        sorted(filter_valid_exports(all_exports(data_dir)), key=lambda e: e.athlete_id)
    ):
        old, new = extract_measurements(earlier), extract_measurements(later)
        for key in old | new:
            if earlier.athlete_id == later.athlete_id and old.get(key) != new.get(key):
                change_type = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                values = (snapshot.get(key, [None])[-1] for snapshot in (old, new))
                expected.append(
                    (later.athlete_id, later.file_id, *key, change_type, *values)
                )
    assert_same_rows(
        export_snapshot_diff(spark, data_dir, output=str(tmp_path)), expected
    )
    assert read_quarantine_statuses(tmp_path) == get_failure_statuses(
        all_exports(data_dir)
    )


def test_record_recovery(spark, data_dir, tmp_path):
    records_by_athlete = {}
    exports = filter_valid_exports(all_exports(data_dir))
    for export in exports:
        retained = records_by_athlete.get(export.athlete_id, {})
        local_times = [
            row.get("local_date_time") or row.get("local_date_time_start_time")
            for table in RECORD_TABLES
            for row in export.rows.get(table.name, [])
        ]
        if min_time := min(filter(None, local_times), default=None):
            retained = {
                key: old
                for key, old in retained.items()
                if (old[1][1] or min_time) < min_time
            }
        snapshot = {
            key: (export.file_id, row)
            for key, row in extract_measurements(export).items()
        }
        records_by_athlete[export.athlete_id] = retained | snapshot
    latest_ids = {export.file_id for export in newest(exports)}
    expected = [
        (athlete_id, file_id, *key, *row, file_id not in latest_ids)
        for athlete_id, records in records_by_athlete.items()
        for key, (file_id, row) in records.items()
    ]
    assert_same_rows(
        export_record_recovery(spark, data_dir, output=str(tmp_path)), expected
    )
    assert read_quarantine_statuses(tmp_path) == get_failure_statuses(
        all_exports(data_dir)
    )


def test_corrupt_exports_are_quarantined_without_partial_output(spark, tmp_path):
    # Exports corrupted on purpose: in the last database page, and in the compressed stream.
    db_bytes = tables.make_database(
        spans=[tables.make_distance_record(n, "2025-01-01", 1.0) for n in range(60_000)]
    )
    valid_zip = tables.make_zip(db_bytes)
    files = [
        make_drive_file("page", tables.make_zip(db_bytes[:-4096] + b"\xff" * 4096), 1),
        make_drive_file("stream", valid_zip[:5000] + bytes(50) + valid_zip[5050:], 2),
        make_drive_file("blank", tables.make_zip(b""), 3),
        make_drive_file("whole", valid_zip, 4),
    ]
    data_dir = write_tables(tmp_path / "in", drive_files=files)
    expected = {"page": "bad_database", "stream": "bad_zip", "blank": "missing_table"}

    df = distance_records(spark, data_dir, output=str(tmp_path))
    assert_same_rows(df.groupBy("athlete_id").count(), [(4, 60_000)])
    assert read_quarantine_statuses(tmp_path) == expected
    archive_validation(spark, data_dir, output=str(tmp_path))
    assert read_quarantine_statuses(tmp_path) == expected


def test_text_in_numeric_column_becomes_null(spark, tmp_path):
    content = tables.export(
        [tables.make_weight_record(1, "2025-01-01", "heavy", time="noon")]
    )
    data_dir = write_tables(tmp_path, drive_files=[make_drive_file("a", content)])
    day = tables.at("2025-01-01")
    assert_same_rows(weight_records(spark, data_dir), [(1, 1, day, None, day, None)])
