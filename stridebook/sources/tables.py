"""Input tables and their declared schemas.

A data directory holds each table as ``<name>.parquet``, either a single file or a directory.
NaN is converted to null on read, so the rest of the library only has to handle nulls.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebook.functions.clock import date_from_ms, on_calendar, timestamp_from_ms
from stridebook.functions.values import nan_to_null


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """An input table, defined by its name and the SQL type of each column."""

    name: str
    columns: dict[str, str]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.conform(
            spark.read.schema(to_ddl(self.columns)).parquet(self.path(data_dir))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = spark.readStream.schema(to_ddl(self.columns)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream needs a directory or a glob; the braces make a single file work as well.
        return self.conform(reader.parquet(f"{data_dir}/{{{self.name}.parquet}}"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Normalize this table's rows, from any source, by replacing NaN with null."""
        double_cols = [
            name for name, dtype in self.columns.items() if dtype == "double"
        ]
        return df.withColumns({name: nan_to_null(col(name)) for name in double_cols})

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise ``ValueError`` if a declared column is missing or mistyped in the stored table."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise ValueError(
                f"{self.name} does not match its schema: {'; '.join(mismatches)}"
            )

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


@dataclass(frozen=True)
class RecordTable(Table):
    """A health record table with a measurement column and a local time column that sets the date."""

    value: str
    local_time: str

    @property
    def local_date(self) -> Column:
        """The record's date in the phone's local time; spans use their start date."""
        return date_from_ms(col(self.local_time)).alias("local_date")

    def dated(self, records: DataFrame) -> DataFrame:
        """Add ``local_date`` and drop records where it is null."""
        return records.withColumn("local_date", self.local_date).filter(
            "local_date IS NOT NULL"
        )

    def with_timestamps(self, records: DataFrame) -> DataFrame:
        """Convert every time column from epoch milliseconds to ``timestamp_ntz``."""
        return self._map_clocks(records, timestamp_from_ms)

    def with_sound_clocks(self, records: DataFrame) -> DataFrame:
        """Replace out-of-range time values with null. Call before doing arithmetic on them."""
        return self._map_clocks(records, on_calendar)

    def _map_clocks(
        self, records: DataFrame, convert: Callable[[Column], Column]
    ) -> DataFrame:
        time_cols = [
            name
            for name in self.columns.keys() & records.columns
            if name.endswith("time")
        ]
        return records.withColumns({name: convert(col(name)) for name in time_cols})


_RECORD_KEY = {
    "athlete_id": "bigint",
    "row_id": "bigint",
    "last_modified_time": "bigint",
}
_SPAN_TIMES = {
    "start_time": "bigint",
    "end_time": "bigint",
    "local_date_time_start_time": "bigint",
    "local_date_time_end_time": "bigint",
}

WEIGHINGS = RecordTable(
    "weight_record_table",
    {
        **_RECORD_KEY,
        "time": "bigint",
        "local_date_time": "bigint",
        "weight": "double",
        "app_info_id": "bigint",
    },
    value="weight",
    local_time="local_date_time",
)
SPANS = RecordTable(
    "distance_record_table",
    {**_RECORD_KEY, **_SPAN_TIMES, "distance": "double", "app_info_id": "bigint"},
    value="distance",
    local_time="local_date_time_start_time",
)
STEPS = RecordTable(
    "steps_record_table",
    {**_RECORD_KEY, **_SPAN_TIMES, "step_count": "bigint", "app_info_id": "bigint"},
    value="step_count",
    local_time="local_date_time_start_time",
)
RECORD_TABLES = (WEIGHINGS, SPANS, STEPS)

TRACKER_SPANS = replace(SPANS, name="tracker_spans")
SPAN_REVIEWS = Table(
    "span_reviews",
    {
        "athlete_id": "bigint",
        "table_name": "string",
        "row_id": "bigint",
        "reviewed_as": "string",
        "reviewed_at": "timestamp_ntz",
    },
)

ACTIVITIES = Table(
    "activities",
    {
        "athlete_id": "bigint",
        "activity_id": "bigint",
        "start_date": "timestamp_ntz",
        "start_date_local": "timestamp_ntz",
        "type": "string",
        "distance": "double",
        "moving_time": "bigint",
        "elapsed_time": "bigint",
        "total_elevation_gain": "double",
        "average_heartrate": "double",
        "workout_type": "bigint",
        "activity_name": "string",
        "fetched_at": "timestamp_ntz",
    },
)
ACTIVITY_PAGES = Table(
    "activity_pages",
    {
        "page_id": "bigint",
        "athlete_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "page_no": "int",
        "http_status": "int",
        "response_body": "string",
    },
)
DRIVE_FILES = Table(
    "drive_files",
    {
        "file_id": "string",
        "athlete_id": "bigint",
        "file_name": "string",
        "mime_type": "string",
        "modified_time": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
SHEET_ROWS = Table(
    "sheet_rows",
    {
        "file_id": "string",
        "tab_name": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
)
ATHLETES = Table(
    "athletes",
    {
        "athlete_id": "bigint",
        "firstname": "string",
        "lastname": "string",
        "time_zone": "string",
        "created_at": "timestamp_ntz",
    },
)
SOURCE_APPS = Table(
    "source_apps",
    {
        "app_info_id": "bigint",
        "app_name": "string",
        "device_kind": "string",
        "app_priority": "int",
    },
)

INPUT_TABLES = (
    *RECORD_TABLES,
    TRACKER_SPANS,
    SPAN_REVIEWS,
    ACTIVITIES,
    ACTIVITY_PAGES,
    DRIVE_FILES,
    SHEET_ROWS,
    ATHLETES,
    SOURCE_APPS,
)
