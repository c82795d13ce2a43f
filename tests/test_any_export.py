"""Test exports with varied sizes, names, locations and contents. All exports are synthetic."""

import io
import tempfile
import tracemalloc
import zipfile
from datetime import date

import pyarrow as pa
import pytest

from stridebook.equivalents import load_sql_equivalents
from stridebook.plans.ingest.records import archive_scan, weight_records
from stridebook.plans.ingest.unload import archive_table_unload, read_unloaded
from stridebook.plans.log.report import daily_report, season_end_report
from stridebook.sources import drive
from stridebook.sources.export_db import (
    DB_MEMBER_NAME,
    UnreadableExportError,
    open_export,
    table_names,
)
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_same_rows, query
from tests.support.tables import (
    make_drive_file,
    page,
    read_rows,
    make_weight_record,
    write_tables,
)
from tests.support.unpacking import (
    all_exports,
    as_input_tables,
    filter_valid_exports,
    newest,
)

SINGLE_WEIGHT_EXPORT = tables.export([make_weight_record(1, "2025-01-02", 80_000.0)])


def write_landing_file(landing_dir, athlete_id, name, content):
    (landing_dir / f"athlete_id={athlete_id}").mkdir(parents=True, exist_ok=True)
    (landing_dir / f"athlete_id={athlete_id}" / name).write_bytes(content)


def test_reads_all_rows_from_database_over_2_gib(spark, tmp_path):
    # SQLite relies on the page count in its header, so padding yields a large but valid file.
    buffer = io.BytesIO()
    with (
        zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
        archive.open(DB_MEMBER_NAME, "w", force_zip64=True) as member,
    ):
        member.write(
            tables.make_database(
                [make_weight_record(n, "2025-01-02", 7e4) for n in range(500)]
            )
        )
        member.writelines([bytes(2**24)] * 2**7)
    data_dir = write_tables(
        tmp_path, drive_files=[make_drive_file("large", buffer.getvalue())]
    )
    assert weight_records(spark, data_dir).count() == 500


def test_open_export_bounds_memory_and_removes_temp_files(tmp_path, monkeypatch):
    large_export = tables.export(
        then="CREATE TABLE photos AS SELECT zeroblob(40000000) AS photo"
    )
    corrupt_exports = [
        tables.make_zip(b"no database" * 100),
        large_export[:3000] + bytes(50) + large_export[3050:],
    ]
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))

    tracemalloc.start()
    with open_export(pa.BufferReader(large_export)) as database:
        assert "photos" in table_names(database) and len(list(tmp_path.iterdir())) == 1
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for content in corrupt_exports:
        with (
            pytest.raises(UnreadableExportError),
            open_export(pa.BufferReader(content)) as database,
        ):
            table_names(database)
    assert peak_bytes < 10_000_000 and list(tmp_path.iterdir()) == []


def test_empty_landing_file_is_quarantined(spark, no_data, tmp_path):
    write_landing_file(tmp_path / "files", 1, "Health Connect.zip", b"")
    write_landing_file(
        tmp_path / "files", 2, "Health Connect.zip", SINGLE_WEIGHT_EXPORT
    )
    records_df = weight_records(
        spark, no_data, landing=str(tmp_path / "files"), output=str(tmp_path)
    )
    assert [row.athlete_id for row in records_df.collect()] == [2]
    (quarantined,) = read_rows(tmp_path / "quarantine")
    assert (quarantined["athlete_id"], quarantined["status"]) == (1, "empty")


def test_daily_report_uses_latest_matching_file_and_records_skipped_athletes(
    spark, tmp_path
):
    files = [
        make_drive_file("a1", None, 1, "2025-01-01"),
        make_drive_file(
            "a2", SINGLE_WEIGHT_EXPORT, 1, "2025-02-01", name="../my phone.zip"
        ),
        make_drive_file("a3", None, 1, "2025-03-01", name="later.ZIP"),
        make_drive_file("b1", SINGLE_WEIGHT_EXPORT, 2, "2025-01-01"),
        make_drive_file("b2", b"", 2, "2025-02-01", name=".zip"),
        make_drive_file("c", SINGLE_WEIGHT_EXPORT, 3),
        tables.spreadsheet("d", 4),
    ]
    start_dates = dict.fromkeys(
        ["start_date", "start_date_local"], f"{date.today()}T00:00:00Z"
    )
    run = {
        "id": 7,
        "type": "Run",
        "distance": 1609.34,
        "moving_time": 627,
        **start_dates,
    }
    pages = [page(athlete_id, [run], athlete_id) for athlete_id in (1, 2, 4)]
    data_dir = write_tables(tmp_path / "in", drive_files=files, activity_pages=pages)

    weight_row = (1, date(2025, 1, 2), None, "../my phone.zip", 176.3696, *[None] * 5)
    run_row = (
        1,
        date.today(),
        7,
        "../my phone.zip",
        None,
        None,
        None,
        1.0,
        10.45,
        10.45,
    )
    assert_same_rows(
        daily_report(spark, data_dir, output=str(tmp_path)), [weight_row, run_row]
    )
    outcomes = {
        row["athlete_id"]: row["status"] for row in read_rows(tmp_path / "outcomes")
    }
    assert outcomes == {1: "reported", 2: "bad_export", 3: "no_feed", 4: "no_export"}
    report_csv = "".join(
        file.read_text() for file in sorted((tmp_path / "report").glob("*.csv"))
    )
    assert report_csv.index("176.4,") < report_csv.index("1.0,10.4,10.4")

    assert_same_rows(season_end_report(spark, data_dir), [weight_row])
    rerun_df = daily_report(spark, data_dir, landing=str(tmp_path / "landing"), rows=1)
    assert_same_rows(
        rerun_df.select("file_name", "activity_id"), [(".._my phone.zip", 7)]
    )


def test_daily_report_matches_recent_log_of_extracted_inputs(spark, season, tmp_path):
    athletes_with_feed = {
        athlete_id
        for (athlete_id,) in query(
            season, "SELECT athlete_id FROM responses WHERE items NOTNULL"
        )
    }
    exports = [
        export
        for export in filter_valid_exports(newest(all_exports(season)))
        if export.athlete_id in athletes_with_feed
    ]
    activities = [
        row for (row,) in query(season, "SELECT own FROM sighted_activities own")
    ]
    activities = [
        row
        for row in activities
        if row["athlete_id"] in {export.athlete_id for export in exports}
    ]
    extracted_dir = write_tables(
        tmp_path, activities=activities, **as_input_tables(exports)
    )

    report_df = daily_report(
        spark, season, as_of=date(2025, 3, 31), file_name="Health Connect.zip"
    )
    assert_matches_sql(
        report_df.drop("file_name"),
        extracted_dir,
        load_sql_equivalents()["recent_training_log"],
    )


def test_unload_returns_every_cell_of_every_table(spark, data_dir):
    def encode_cell(value):
        sqlite_types = {
            type(None): "null",
            int: "integer",
            float: "real",
            str: "text",
            bytes: "blob",
        }
        encoded = value.hex() if isinstance(value, bytes) else value
        return sqlite_types[type(value)], *(
            encoded if isinstance(encoded, t) else None for t in (int, float, str)
        )

    expected = [
        (export.athlete_id, table, row_no, name, *encode_cell(value))
        for export in newest(all_exports(data_dir))
        for table, rows in export.rows.items()
        for row_no, row in enumerate(rows, start=1)
        for name, value in row.items()
    ]
    assert_same_rows(archive_table_unload(spark, data_dir), expected)


def test_selected_tables_round_trip_with_source_columns(spark, tmp_path):
    script = """
        CREATE TABLE "a ""b"" / c" (rowid, "x.y" INTEGER, row_no);
        INSERT INTO "a ""b"" / c" VALUES (9, 'text', 1), (3, x'00ff', 2.5), (3, x'00ff', NULL);
        CREATE TABLE keyed (name, rank, PRIMARY KEY (rank DESC, name)) WITHOUT ROWID;
        INSERT INTO keyed VALUES ('a', 2), ('z', 1);
        CREATE TABLE unused (id);
    """
    contents = [tables.export(then=script), SINGLE_WEIGHT_EXPORT, b"no zip"]
    files = [
        make_drive_file(f"file-{n}", content, n)
        for n, content in enumerate(contents, start=1)
    ]
    data_dir = write_tables(tmp_path / "in", drive_files=files)
    names = ['a "b" / c', "unused"]
    assert (
        archive_table_unload(
            spark, data_dir, tables=names, output=str(tmp_path)
        ).count()
        == 9
    )

    unloaded_df = read_unloaded(spark, str(tmp_path), names[0])
    assert unloaded_df.dtypes[2:] == [
        ("rowid", "bigint"),
        ("x.y", "string"),
        ("_row_no", "double"),
    ]
    assert_same_rows(
        unloaded_df,
        [(1, 1, 9, "text", 1.0), (1, 2, 3, "00ff", 2.5), (1, 3, 3, "00ff", None)],
    )
    missing_tables = [
        (row["athlete_id"], row["table_name"])
        for row in read_rows(tmp_path / "missing_tables")
    ]
    assert_same_rows(missing_tables, [(2, name) for name in names])
    assert [row["status"] for row in read_rows(tmp_path / "quarantine")] == ["bad_zip"]
    assert_same_rows(
        archive_scan(spark, data_dir, table="keyed"), [(1, 1, "z", 1), (1, 2, "a", 2)]
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_selects_latest_exports_without_sorting_file_bytes(
    spark, tmp_path, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr(drive, "BROADCAST_ROWS", broadcast_rows, raising=False)
    files = [
        make_drive_file("z", b"older", modified="2025-02-01"),
        make_drive_file("a", b"tied"),
        make_drive_file("b", b"newest"),
        make_drive_file("c", b"undated", athlete_id=2) | {"modified_time": None},
    ]
    latest_df = drive.current_exports(spark, write_tables(tmp_path, drive_files=files))
    latest_df.explain("formatted")
    sort_nodes = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Sort" in node
    ]
    assert sort_nodes and not any("file_bytes" in node for node in sort_nodes)
    assert sorted(row.file_bytes for row in latest_df.collect()) == [
        b"newest",
        b"undated",
    ]

    deduplicated_df = drive.current_exports(
        spark, write_tables(tmp_path, drive_files=files)
    )
    assert sorted(row.file_bytes for row in deduplicated_df.collect()) == [
        b"newest",
        b"undated",
    ]
