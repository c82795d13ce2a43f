"""Reference reader for verifying the scans: extracts exports to disk and reads them sequentially."""

import io
import sqlite3
import tempfile
import zipfile
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache

from stridebook.sources.tables import DRIVE_FILES
from tests.support.tables import read_input_rows

WEIGHT = "weight_record_table"
DISTANCE = "distance_record_table"
REQUIRED_COLUMNS = {
    WEIGHT: ["row_id", "last_modified_time", "time", "local_date_time", "weight"],
    DISTANCE: [
        "row_id",
        "last_modified_time",
        "start_time",
        "end_time",
        "local_date_time_start_time",
        "local_date_time_end_time",
        "distance",
    ],
}


@dataclass
class Export:
    athlete_id: int
    file_id: str
    fault: str | None = None
    types: dict[str, dict[str, str]] = field(default_factory=dict)
    rows: dict[str, list[dict]] = field(default_factory=dict)

    def status(self, tables=(WEIGHT, DISTANCE)) -> str:
        if self.fault:
            return self.fault
        if any(table not in self.types for table in tables):
            return "missing_table"
        if any(
            name not in self.types[table]
            for table in tables
            for name in REQUIRED_COLUMNS[table]
        ):
            return "missing_column"
        return "ok"


@cache
def all_exports(data_dir: str) -> list[Export]:
    """Read all exports, ordered by modification time with the oldest first."""
    files = [
        f
        for f in read_input_rows(data_dir, DRIVE_FILES)
        if f["file_name"] == "Health Connect.zip"
    ]
    return [
        _unpack(f)
        for f in sorted(files, key=lambda f: (f["modified_time"], f["file_id"]))
    ]


def newest(exports: list[Export]) -> list[Export]:
    return list({export.athlete_id: export for export in exports}.values())


def filter_valid_exports(
    exports: list[Export], tables=(WEIGHT, DISTANCE)
) -> list[Export]:
    return [export for export in exports if export.status(tables) == "ok"]


def as_input_tables(exports: list[Export]) -> dict[str, list[dict]]:
    """Convert export records to input table rows, keyed by table name."""
    return {
        table: [
            row | {"athlete_id": e.athlete_id} for e in exports for row in e.rows[table]
        ]
        for table in REQUIRED_COLUMNS
    }


def _unpack(file: dict) -> Export:
    export = Export(file["athlete_id"], file["file_id"])
    with tempfile.TemporaryDirectory() as tmp_dir:
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
            path = archive.extract("health_connect_export.db", tmp_dir)
            with closing(sqlite3.connect(path)) as conn:
                conn.row_factory = sqlite3.Row
                for (table,) in conn.execute(
                    "SELECT name FROM sqlite_master WHERE type='table'"
                ):
                    columns = conn.execute(f"PRAGMA table_info([{table}])")
                    export.types[table] = {
                        column["name"]: column["type"] for column in columns
                    }
                    export.rows[table] = list(
                        map(dict, conn.execute(f"SELECT * FROM [{table}]"))
                    )
        except zipfile.BadZipFile:
            export.fault = "bad_zip" if file["file_bytes"] else "empty"
        except KeyError:
            export.fault = "no_member"
        except sqlite3.DatabaseError:
            export.fault = "bad_database"
    return export
