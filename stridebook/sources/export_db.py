"""Read one health export inside a task: a zip that holds a SQLite database."""

import lzma
import sqlite3
import struct
import tempfile
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

import pyarrow as pa

DB_MEMBER_NAME = "health_connect_export.db"

# Tables by name, each with its columns and their SQL types.
Layout = dict[str, dict[str, str]]

_COPY_BYTES = 1 << 20
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableExportError(Exception):
    """An export that cannot be loaded, with a short status and a reason in words."""

    def __init__(self, status: str, reason: str):
        super().__init__(reason)
        self.status = status


@contextmanager
def open_export(content: pa.NativeFile) -> Iterator[sqlite3.Connection]:
    """Open an export's database, of any size, for reading.

    It is streamed into a file that only this task uses and that is gone when the block ends,
    however it ends. Text that is no valid UTF-8 is read with replacement characters.
    """
    with tempfile.NamedTemporaryFile(prefix="export-", suffix=".db") as copy:
        copy.writelines(_decompress_database(content))
        copy.flush()
        # As an immutable file it needs no lock, journal or write-ahead log beside it.
        address = f"{Path(copy.name).as_uri()}?mode=ro&immutable=1"
        with closing(sqlite3.connect(address, uri=True)) as database:
            database.text_factory = lambda text: text.decode(errors="replace")
            try:
                yield database
            except (sqlite3.Error, UnicodeDecodeError) as error:
                raise UnreadableExportError("bad_database", str(error)) from error


def _decompress_database(content: pa.NativeFile) -> Iterator[bytes]:
    if not content.size():
        raise UnreadableExportError("empty", "the file has no bytes")
    try:
        with zipfile.ZipFile(content) as archive:
            if DB_MEMBER_NAME not in archive.namelist():
                raise UnreadableExportError(
                    "no_member", f"the zip has no {DB_MEMBER_NAME} at top level"
                )
            with archive.open(DB_MEMBER_NAME) as member:
                while part := member.read(_COPY_BYTES):
                    yield part
    except _ZIP_ERRORS as error:
        raise UnreadableExportError("bad_zip", str(error)) from error


def quote_identifier(name: str) -> str:
    """A table or column name, whatever it holds, as a SQLite identifier."""
    return '"' + name.replace('"', '""') + '"'


def table_names(database: sqlite3.Connection) -> list[str]:
    """All tables, SQLite's own included; no views or indexes."""
    listing = database.execute("SELECT name FROM sqlite_master WHERE type = 'table'")
    return [name for (name,) in listing]


def declared_types(database: sqlite3.Connection, table: str) -> dict[str, str]:
    """A table's columns with their declared types, '' where there is none."""
    return dict(
        database.execute("SELECT name, type FROM pragma_table_xinfo(?)", (table,))
    )


def count_non_null(
    database: sqlite3.Connection, table: str, columns: list[str]
) -> tuple[int, ...]:
    """A table's number of rows, followed by each column's number of values."""
    counts = ", ".join(
        ["count(*)", *(f"count({quote_identifier(name)})" for name in columns)]
    )
    return database.execute(
        f"SELECT {counts} FROM {quote_identifier(table)}"
    ).fetchone()


def intersect_layout(database: sqlite3.Connection, wanted: Layout) -> Layout:
    """The part of a layout that the database has."""
    found = {}
    for table in sorted(wanted.keys() & table_names(database)):
        names = declared_types(database, table)
        if columns := {
            name: kind for name, kind in wanted[table].items() if name in names
        }:
            found[table] = columns
    return found


def validate_layout(database: sqlite3.Connection, wanted: Layout) -> None:
    """Raise unless the database has all these tables, with their columns, readable to the end."""
    absent = sorted(set(wanted) - set(table_names(database)))
    if absent:
        raise UnreadableExportError("missing_table", f"no table {', '.join(absent)}")
    for table, columns in wanted.items():
        absent = sorted(set(columns) - set(declared_types(database, table)))
        if absent:
            raise UnreadableExportError(
                "missing_column", f"{table} has no {', '.join(absent)}"
            )
        count_non_null(database, table, list(columns))


def select_numbers(
    database: sqlite3.Connection, table: str, columns: dict[str, str]
) -> sqlite3.Cursor:
    """A table's bigint and double columns. Any cell may hold text; that is null."""
    cells = ", ".join(
        f"CASE WHEN typeof({quote_identifier(name)}) IN ('integer', 'real') "
        f"THEN CAST({quote_identifier(name)} AS {kind}) END"
        for name, kind in columns.items()
    )
    return database.execute(f"SELECT {cells} FROM {quote_identifier(table)}")


def select_all(database: sqlite3.Connection, table: str) -> sqlite3.Cursor:
    """All of a table, by ascending rowid, or by primary key if it has no rowid."""
    # Read without an index, a table comes in rowid order, even if a column hides that name.
    order = "NOT INDEXED"
    if database.execute("SELECT wr FROM pragma_table_list(?)", (table,)).fetchone()[0]:
        key = database.execute(
            "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", (table,)
        )
        order = f"ORDER BY {', '.join(quote_identifier(name) for (name,) in key)}"
    return database.execute(f"SELECT * FROM {quote_identifier(table)} {order}")
