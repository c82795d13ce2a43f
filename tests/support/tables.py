"""Build small input tables, exports and API responses. All data is synthetic."""

import io
import json
import sqlite3
import tempfile
import zipfile
from contextlib import closing
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stridebook.defaults import EXPORT_NAME, SHEET_NAME
from stridebook.sources.drive import SPREADSHEET_MIME_TYPE
from stridebook.sources.export_db import DB_MEMBER_NAME
from stridebook.sources.tables import INPUT_TABLES, SPANS, WEIGHINGS, Table

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def ms(moment: str | datetime | None) -> int | None:
    if moment is None:
        return None
    moment = at(moment) if isinstance(moment, str) else moment
    return (moment - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append one Parquet file to every input table in ``data_dir``. Omitted columns are null."""
    for table in INPUT_TABLES:
        table_dir = Path(data_dir) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(table, rows.pop(table.name, [])), part_file)
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def read_rows(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_input_rows(data_dir: str, table: Table) -> list[dict]:
    return read_rows(f"{data_dir}/{table.name}.parquet")


def make_weight_record(row_id, local, weight, athlete_id=1, **other) -> dict:
    timestamps = dict.fromkeys(
        ("last_modified_time", "time", "local_date_time"), ms(local)
    )
    return {
        "athlete_id": athlete_id,
        "row_id": row_id,
        "weight": weight,
        **timestamps,
        **other,
    }


def make_distance_record(
    row_id, local, distance, minutes=20, athlete_id=1, **other
) -> dict:
    start = ms(local)
    end = None if start is None else start + int(minutes * 60_000)
    return {
        "athlete_id": athlete_id,
        "row_id": row_id,
        "last_modified_time": end,
        "start_time": start,
        "end_time": end,
        "local_date_time_start_time": start,
        "local_date_time_end_time": end,
        "distance": distance,
        **other,
    }


def make_activity(
    activity_id, local, distance, seconds, kind="Run", athlete_id=1, **other
) -> dict:
    start = at(local) if isinstance(local, str) else local
    return {
        "athlete_id": athlete_id,
        "activity_id": activity_id,
        "start_date": start,
        "start_date_local": start,
        "type": kind,
        "distance": distance,
        "moving_time": seconds,
        "elapsed_time": seconds,
        "fetched_at": start + timedelta(days=1),
        **other,
    }


def page(page_id, body, athlete_id=1, status=200, fetched="2025-03-01") -> dict:
    return {
        "page_id": page_id,
        "athlete_id": athlete_id,
        "fetched_at": at(fetched),
        "page_no": 1,
        "http_status": status,
        "response_body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_drive_file(
    file_id, content, athlete_id=1, modified="2025-03-01", name=EXPORT_NAME
) -> dict:
    return {
        "file_id": file_id,
        "athlete_id": athlete_id,
        "file_name": name,
        "mime_type": "application/zip",
        "modified_time": at(modified),
        "file_bytes": content,
    }


def spreadsheet(file_id, athlete_id=1, modified="2025-03-01") -> dict:
    file = make_drive_file(file_id, None, athlete_id, modified, SHEET_NAME)
    return file | {"mime_type": SPREADSHEET_MIME_TYPE}


def make_sheet_rows(file_id, grid, tab_name="Sheet1") -> list[dict]:
    return [
        {"file_id": file_id, "tab_name": tab_name, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(grid, start=1)
    ]


def make_database(weights=(), spans=(), then: str = "") -> bytes:
    """Return SQLite database bytes with weight and distance tables, after running SQL script ``then``."""
    with tempfile.TemporaryDirectory() as tmp_dir:
        path = Path(tmp_dir) / "phone.db"
        with closing(sqlite3.connect(path)) as conn:
            for table, rows in ((WEIGHINGS, weights), (SPANS, spans)):
                columns = [
                    name
                    for name in table.columns
                    if name not in ("athlete_id", "row_id")
                ]
                column_defs = ", ".join(
                    f"{name} {'REAL' if name == table.value else 'INTEGER'}"
                    for name in columns
                )
                conn.execute(
                    f"CREATE TABLE {table.name} ({column_defs}, row_id INTEGER PRIMARY KEY)"
                )
                conn.executemany(
                    f"INSERT INTO {table.name} VALUES ({'?, ' * len(columns)}?)",
                    [[row.get(name) for name in (*columns, "row_id")] for row in rows],
                )
            conn.commit()
            conn.executescript(then)
        return path.read_bytes()


def make_zip(content: bytes, member: str = DB_MEMBER_NAME) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("about.txt", "made up for a test")
        archive.writestr(member, content)
    return buffer.getvalue()


def export(weights=(), spans=(), then: str = "") -> bytes:
    return make_zip(make_database(weights, spans, then))
