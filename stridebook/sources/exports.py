"""Scan health exports, parallelized by file.

Every scan takes rows with ``athlete_id``, ``file_id`` and either ``file_bytes`` or the ``location``
of a landed file. For each file it emits one *status* row, with a ``status`` and an optional
``reason``, and, if the status is 'ok', the *content* rows, which have a ``table_name``. A single
pass therefore feeds both a table and its quarantine, and a corrupt file never fails the job or
produces partial output. Tasks emit rows in small batches regardless of export size.
"""

import sqlite3
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from stridebook.sources.export_db import (
    Layout,
    UnreadableExportError,
    count_non_null,
    declared_types,
    open_export,
    intersect_layout,
    validate_layout,
    select_all,
    select_numbers,
    table_names,
)
from stridebook.sources.tables import (
    RECORD_TABLES,
    SPANS,
    WEIGHINGS,
    RecordTable,
    to_ddl,
)

# The tables that an export must have for the training log.
LOG_TABLES = (WEIGHINGS, SPANS)

STATUS_COLUMNS = {
    "athlete_id": "bigint",
    "file_id": "string",
    "status": "string",
    "reason": "string",
}

CELL_COLUMNS = {
    "row_no": "bigint",
    "column_name": "string",
    "value_type": "string",
    "integer_value": "bigint",
    "real_value": "double",
    "text_value": "string",
}

# Maps the Python types returned by sqlite3 to SQLite storage class names.
_VALUE_TYPES = {
    type(None): "null",
    int: "integer",
    float: "real",
    str: "text",
    bytes: "blob",
}
_BATCH_ROWS = 50_000
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

# Reads an open database as (table name, values by column) chunks. Errors must be raised eagerly by
# the call itself, before the first chunk is consumed.
_Reader = Callable[[sqlite3.Connection], Iterable[tuple[str, dict[str, Sequence]]]]
# A group of output rows as (constant values, per-row values by column). Omitted columns are null.
_Chunk = tuple[dict, dict[str, Sequence]]


def exported_columns(table: RecordTable) -> dict[str, str]:
    """Return the columns that a record table must have in an export."""
    optional = ("athlete_id", "app_info_id")
    return {
        name: dtype for name, dtype in table.columns.items() if name not in optional
    }


def scan_records(
    exports: DataFrame, tables: Sequence[RecordTable] = LOG_TABLES
) -> DataFrame:
    """Scan the records of the given tables. In each row, columns from other tables are null."""
    return _scan_numbers(exports, _required_layout(tables), _required_layout(tables))


def scan_all_records(exports: DataFrame) -> DataFrame:
    """Scan the log tables like ``scan_records``, plus steps and app IDs where available."""
    full_layout = {
        table.name: exported_columns(table) | {"app_info_id": "bigint"}
        for table in RECORD_TABLES
    }
    return _scan_numbers(exports, _required_layout(LOG_TABLES), full_layout)


def scan_statuses(exports: DataFrame) -> DataFrame:
    """Return only the status rows of ``scan_records``. Tables are fully read but not extracted."""
    return file_statuses(_scan_numbers(exports, _required_layout(LOG_TABLES), {}))


def scan_tables(exports: DataFrame) -> DataFrame:
    """List every table in each export with its ``row_count``."""

    def read(conn):
        tables = table_names(conn)
        return [
            (table, {"row_count": count_non_null(conn, table, [])}) for table in tables
        ]

    return _scan(exports, {"row_count": "bigint"}, read)


def scan_columns(exports: DataFrame) -> DataFrame:
    """Profile every column in each export: declared type, row count and null count."""
    columns = {
        "column_name": "string",
        "declared_type": "string",
        "row_count": "bigint",
        "null_count": "bigint",
    }

    def profile_table(conn, table):
        types = declared_types(conn, table)
        total, *non_null_counts = count_non_null(conn, table, list(types))
        rows = [
            (*column, total, total - count)
            for column, count in zip(types.items(), non_null_counts)
        ]
        return dict(zip(columns, zip(*rows)))

    def read(conn):
        return [(table, profile_table(conn, table)) for table in table_names(conn)]

    return _scan(exports, columns, read)


def scan_cells(exports: DataFrame, tables: Sequence[str] = ()) -> DataFrame:
    """Return one row per raw cell value in the given tables (all tables by default).

    Each table found also emits one header row per column, with a null ``row_no`` and the zero-based
    column index as ``integer_value``. This distinguishes an empty table from a missing one.
    """

    def iter_chunks(conn, selected_tables):
        for table in selected_tables:
            cursor, rows_read = select_all(conn, table), 0
            column_names = [column[0] for column in cursor.description]
            yield table, {
                "column_name": column_names,
                "integer_value": range(len(column_names)),
            }
            while rows := cursor.fetchmany(_BATCH_ROWS // len(column_names)):
                yield table, _rows_to_cells(
                    rows, column_names, first_row_no=rows_read + 1
                )
                rows_read += len(rows)

    def read(conn):
        selected_tables = [
            table for table in table_names(conn) if table in tables or not tables
        ]
        for table in selected_tables:
            deque(select_all(conn, table), maxlen=0)
        return iter_chunks(conn, selected_tables)

    return _scan(exports, CELL_COLUMNS, read)


def _rows_to_cells(
    rows: list[tuple], column_names: list[str], first_row_no: int
) -> dict[str, Sequence]:
    values = [value for row in rows for value in row]
    value_types = [_VALUE_TYPES[type(value)] for value in values]
    encoded_values = (
        value.hex() if isinstance(value, bytes) else value for value in values
    )
    return {
        "row_no": [
            first_row_no + offset for offset in range(len(rows)) for _ in column_names
        ],
        "column_name": column_names * len(rows),
        "value_type": value_types,
        "integer_value": [
            value if isinstance(value, int) else None for value in values
        ],
        "real_value": [value if isinstance(value, float) else None for value in values],
        "text_value": [
            value if isinstance(value, str) else None for value in encoded_values
        ],
    }


def file_statuses(scan: DataFrame) -> DataFrame:
    """Return one row per scanned file, with its status and reason."""
    return scan.filter("status IS NOT NULL").select(
        "athlete_id", "file_id", "status", "reason"
    )


def readable_files(scan: DataFrame) -> DataFrame:
    """Return the files that were read successfully, including those with no rows."""
    return file_statuses(scan).filter("status = 'ok'")


def unreadable_files(scan: DataFrame) -> DataFrame:
    """Return the files that could not be read, with the failure reason."""
    return file_statuses(scan).filter("status != 'ok'")


def content_rows(scan: DataFrame) -> DataFrame:
    """Return the content rows extracted from readable files."""
    return scan.filter("table_name IS NOT NULL").drop("status", "reason")


def select_table_records(scan: DataFrame, table: RecordTable) -> DataFrame:
    """Select one table's rows from the output of ``scan_records``."""
    return scan.filter(col("table_name") == table.name).select(
        "athlete_id", *exported_columns(table)
    )


def measurements(scan: DataFrame) -> DataFrame:
    """Normalize record table rows to a common schema with ``local_time`` and ``value``."""
    return content_rows(scan).select(
        "athlete_id",
        "file_id",
        "table_name",
        "row_id",
        "last_modified_time",
        coalesce(*(table.local_time for table in LOG_TABLES)).alias("local_time"),
        coalesce(*(table.value for table in LOG_TABLES)).alias("value"),
    )


def _required_layout(tables: Sequence[RecordTable]) -> Layout:
    return {table.name: exported_columns(table) for table in tables}


def _scan_numbers(exports: DataFrame, required: Layout, requested: Layout) -> DataFrame:
    """Validate exports against ``required`` and extract the ``requested`` columns that exist."""

    def iter_chunks(conn, layout):
        for table, columns in layout.items():
            cursor = select_numbers(conn, table, columns)
            while rows := cursor.fetchmany(_BATCH_ROWS):
                yield table, dict(zip(columns, zip(*rows)))

    def read(conn):
        validate_layout(conn, required)
        layout = intersect_layout(conn, requested)
        if layout != required:
            validate_layout(conn, layout)
        return iter_chunks(conn, layout)

    all_columns = {
        name: dtype for columns in requested.values() for name, dtype in columns.items()
    }
    return _scan(exports, all_columns, read)


def _scan(
    exports: DataFrame, content_columns: dict[str, str], reader: _Reader
) -> DataFrame:
    columns = STATUS_COLUMNS | {"table_name": "string"} | content_columns
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    is_landed = "location" in exports.columns
    open_file = _open_landed if is_landed else _open_stored

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for athlete_id, file_id, source in zip(*batch.columns):
                file_key = {
                    "athlete_id": athlete_id.as_py(),
                    "file_id": file_id.as_py(),
                }
                with open_file(source) as content:
                    yield from _decode_file(file_key, content, reader)

    files = exports.select(
        "athlete_id", "file_id", "location" if is_landed else "file_bytes"
    )
    return files.mapInArrow(
        lambda batches: _batch_chunks(iter_chunks(batches), schema), to_ddl(columns)
    )


def _open_stored(content: pa.BinaryScalar) -> pa.NativeFile:
    return pa.BufferReader(content.as_buffer() if content.is_valid else b"")


def _open_landed(location: pa.StringScalar) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(location.as_py())
    return filesystem.open_input_file(path)


def _decode_file(
    file_key: dict, content: pa.NativeFile, reader: _Reader
) -> Iterator[_Chunk]:
    status, reason = "ok", None
    try:
        with open_export(content) as conn:
            for table, values in reader(conn):
                yield file_key | {"table_name": table}, values
    except UnreadableExportError as error:
        status, reason = error.status, str(error)
    yield file_key, {"status": [status], "reason": [reason]}


def _batch_chunks(
    chunks: Iterable[_Chunk], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch chunks from many small files to amortize the fixed cost of building Arrow arrays."""
    buffers = {name: [] for name in schema.names}
    for constants, values in chunks:
        num_rows = len(next(iter(values.values())))
        for name, buffer in buffers.items():
            buffer.extend(
                values[name] if name in values else [constants.get(name)] * num_rows
            )
        if len(buffers["file_id"]) >= _BATCH_ROWS:
            yield pa.record_batch(buffers, schema=schema)
            buffers = {name: [] for name in schema.names}
    if buffers["file_id"]:
        yield pa.record_batch(buffers, schema=schema)
