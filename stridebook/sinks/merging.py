"""Crash-safe Parquet tables for incremental loads.

Load IDs increase monotonically, like micro-batch IDs. A retried load must have the same input.
Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stridebook.operators.frames import semi_join, union_by_name
from stridebook.sinks.folders import (
    exists,
    list_folder,
    read_metadata,
    folder_size_bytes,
    write_note,
)
from stridebook.sinks.tables import overwrite_table
from stridebook.sources.tables import to_ddl

_MOST_SEGMENTS = 8


class AppendTable:
    """An append-only table. Each load overwrites its own partition, so retries are idempotent."""

    def __init__(self, spark: SparkSession, path: str, columns: dict[str, str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def append(self, load: int, rows: DataFrame) -> None:
        """Write a load's rows to its partition."""
        overwrite_table(_cast_to_schema(rows, self.columns), f"{self.path}/load={load}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``load`` partition column."""
        columns = self.columns | {"load": "int"}
        if not exists(self.spark, self.path):
            return _empty_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path)


class MergeTable:
    """A keyed merge-on-read table where each load writes only its changes, exactly once.

    A load writes its rows, plus tombstones for deleted keys, as a new *segment*. For each key, the
    latest load takes precedence. The load is committed by writing a manifest of the segments to
    ``<path>/loads``, so a failure before that point leaves the table unchanged.

    When there are too many segments, the latest ones are compacted into one. An older segment is
    included only once the newer ones reach its size in total, which limits write amplification.
    The directories of obsolete segments are reused to keep storage bounded.

    A key may have multiple rows, which are replaced together. Key columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        key: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = list(key)
        self._stored_columns = columns | {"_load": "int", "_dropped": "boolean"}
        load_ids = [
            int(name) for name in list_folder(spark, f"{path}/loads") if name.isdigit()
        ]
        self._state = {"load": None, "cursor": None, "segments": []}
        if load_ids:
            self._state = read_metadata(spark, f"{path}/loads/{max(load_ids)}")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``among`` on a subset of the key."""
        return self._standing(self._latest(self._state["segments"], among))

    def last_rows(self) -> DataFrame:
        """Return the rows written by the last load."""
        last_segment = self._latest(self._state["segments"][-1:])
        return self._standing(last_segment.filter(col("_load") == self.last_load()))

    def last_load(self) -> int | None:
        """Return the ID of the last committed load."""
        return self._state["load"]

    def is_new(self) -> bool:
        """Return whether the table has no committed loads."""
        return self.last_load() is None

    def has(self, load: int) -> bool:
        """Return whether this load, or a later one, has been committed."""
        return not self.is_new() and load <= self.last_load()

    def cursor(self) -> str | None:
        """Return the cursor committed with the last load."""
        return self._state["cursor"]

    def merge(
        self,
        load: int,
        rows: DataFrame,
        dropping: DataFrame | None = None,
        cursor: str | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete existing rows whose keys are in ``dropping``."""
        if self.has(load):
            return
        changes = rows.select(*self.columns, lit(False).alias("_dropped"))
        if dropping is not None and not self.is_new():
            changes = union_by_name(
                [changes, dropping.select(*self.key, lit(True).alias("_dropped"))]
            )
        segments = list(self._state["segments"])
        segments.append(self._write(changes.withColumn("_load", lit(load)), segments))
        if len(segments) > _MOST_SEGMENTS:
            segments = self._compacted(segments)
        state = {"load": load, "cursor": cursor, "segments": segments}
        write_note(self.spark, f"{self.path}/loads/{load}", state)
        self._state = state

    def _compacted(self, segments: list[dict]) -> list[dict]:
        sizes = [segment["bytes"] for segment in segments]
        start = len(segments) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = self._latest(segments[start:])
        # A tombstone is needed only while an older segment may still contain its key.
        return [
            *segments[:start],
            self._write(rows if start else rows.filter("NOT _dropped"), segments),
        ]

    def _write(self, rows: DataFrame, live_segments: list[dict]) -> dict:
        slot = min(
            set(range(len(live_segments) + 1))
            - {segment["slot"] for segment in live_segments}
        )
        overwrite_table(_cast_to_schema(rows, self._stored_columns), self._folder(slot))
        return {
            "slot": slot,
            "bytes": folder_size_bytes(self.spark, self._folder(slot)),
        }

    def _latest(
        self, segments: list[dict], among: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from its latest load in the given segments."""

        def read_segments(subset: list[dict]) -> DataFrame:
            paths = (self._folder(segment["slot"]) for segment in subset)
            rows = self.spark.read.schema(to_ddl(self._stored_columns)).parquet(*paths)
            return rows if among is None else semi_join(rows, among)

        if len(segments) < 2:
            return (
                read_segments(segments)
                if segments
                else _empty_dataframe(self.spark, self._stored_columns)
            )
        # Skip the first segment when aggregating: it is by far the largest and supersedes nothing.
        latest_loads = (
            read_segments(segments[1:])
            .groupBy(*self.key)
            .agg(F.max("_load").alias("_newest"))
        )
        return (
            read_segments(segments)
            .join(latest_loads, self.key, "left")
            .filter("_load >= nvl(_newest, _load)")
        )

    def _standing(self, rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _dropped").select(*self.columns)

    def _folder(self, slot: int) -> str:
        return f"{self.path}/segments/{slot}"


def _cast_to_schema(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype})" for name, dtype in columns.items())
    )


def _empty_dataframe(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def load_incrementally(
    table: MergeTable,
    rows: DataFrame,
    arrival_col: str,
    upper_bounds: Sequence[Column],
    merge_batch: Callable[[MergeTable, DataFrame, int, str | None], None],
) -> None:
    """Merge the rows whose ``arrival_col`` is after the table's cursor (high-water mark).

    Load 1 covers the rows before the first bound, load 2 those before the second, and so on; a
    final load covers the rest. ``arrival_col`` must be non-null and come from a single clock. The
    cursor is committed atomically with its load in the manifest, so the two always stay in sync.
    """
    arrival_time = col(arrival_col)
    for batch_number, upper_bound in enumerate([*upper_bounds, None], start=1):
        load = max(batch_number, (table.last_load() or 0) + 1)
        cursor = table.cursor()
        predicate = arrival_time.isNotNull()
        if cursor is not None:
            predicate &= arrival_time > lit(cursor).cast(
                rows.schema[arrival_col].dataType
            )
        if upper_bound is not None:
            predicate &= arrival_time < upper_bound
        batch = rows.filter(predicate)
        row_count, next_cursor = batch.agg(
            count("*"), F.max(arrival_time).cast("string")
        ).first()
        if row_count:
            merge_batch(table, batch, load, next_cursor)
