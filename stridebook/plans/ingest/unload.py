"""Extract arbitrary tables from health exports without knowing their schemas in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    pmod,
    when,
)

from stridebook.defaults import EXPORT_NAME
from stridebook.operators.frames import anti_join
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import write_table, write_tables
from stridebook.sources import exports
from stridebook.sources.drive import current_exports

_ROW_KEY = ["athlete_id", "row_no"]
# Table names can contain any character, so partition directories use a hash of the name.
_NUM_BUCKETS = 64


def archive_table_unload(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (),
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    file_pattern: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Unload the given tables (all by default) from each athlete's export as one row per cell.

    Values keep their database storage type, regardless of the declared column type; blobs are
    hex-encoded. Writes ``cells``, from which ``read_unloaded`` reconstructs a table with its
    original columns, ``missing_tables`` with the requested tables absent from a readable export,
    and a ``quarantine`` of unreadable exports.
    """
    output_dir = job_folder(spark, "archive_table_unload", output)
    files = current_exports(spark, data_dir, landing, file_name, file_pattern)
    scan = exports.scan_cells(files, tables).withColumn(
        "shelf", _table_bucket(col("table_name"))
    )
    scan = write_table(scan, f"{output_dir}/cells", "shelf")

    requested = explode(lit(sorted(set(tables))).cast("array<string>")).alias(
        "table_name"
    )
    found = (
        exports.content_rows(scan)
        .filter("row_no IS NULL")
        .select("file_id", "table_name")
    )
    missing = anti_join(
        exports.readable_files(scan).select("athlete_id", "file_id", requested), found
    )
    write_tables(
        output_dir, missing_tables=missing, quarantine=exports.unreadable_files(scan)
    )
    return scan.filter("row_no IS NOT NULL").select(
        "athlete_id", "table_name", *exports.CELL_COLUMNS
    )


def read_unloaded(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read a table that ``archive_table_unload`` wrote to ``output``, with its original columns."""
    cells = spark.read.parquet(f"{output}/cells")
    return pivot_cells(cells.filter(col("shelf") == _table_bucket(lit(table))), table)


def pivot_cells(cells: DataFrame, table: str) -> DataFrame:
    """Pivot stored ``scan_cells`` output into ``athlete_id``, ``row_no`` and the table's columns.

    The schema is the union of the table's columns across all exports. A column is bigint if all its
    values are integers, double if all are numeric, and string otherwise. A column name that
    collides with ``athlete_id`` or ``row_no`` is prefixed with an underscore.
    """
    cells = cells.filter(col("table_name") == table)
    position = F.min(when(isnull("row_no"), col("integer_value")))
    columns = (
        cells.groupBy("column_name").agg(position, collect_set("value_type")).collect()
    )

    def pivot_column(name: str, types: set[str]) -> Column:
        target_type = (
            "string"
            if types & {"text", "blob"}
            else "double" if "real" in types else "bigint"
        )
        values = (
            col(f"{source_type}_value").try_cast(target_type)
            for source_type in ("integer", "real", "text")
        )
        value = F.max(when(col("column_name") == name, coalesce(*values)))
        return value.alias(f"_{name}" if name.lower() in _ROW_KEY else name)

    sorted_columns = sorted(
        (position, name, set(types)) for name, position, types in columns
    )
    if not sorted_columns:
        raise ValueError(f"no readable export has a table {table!r}")
    cells_by_row = cells.filter("row_no IS NOT NULL").groupBy(*_ROW_KEY)
    return cells_by_row.agg(
        *(pivot_column(name, types) for _, name, types in sorted_columns)
    )


def _table_bucket(table_name: Column) -> Column:
    return pmod(F.hash(table_name), lit(_NUM_BUCKETS))
