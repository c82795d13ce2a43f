"""Write Parquet tables as full overwrites."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stridebook.functions.values import named
from stridebook.session import run_concurrently, setting
from stridebook.sinks.folders import ScratchFolder, exists, scratch_scope, write_note

_FINISHED = "_FINISHED"
# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows.
_MAX_OPEN_FILES = 100
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back.

    If computing the new rows fails, the existing table is left unchanged.
    """
    with staged_for(path, rows) as staged_df:
        return overwrite_table(staged_df, path, partition_by)


@contextmanager
def staged_for(path: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows``, staging them first if ``path`` exists so a failed query cannot wipe it."""
    if not exists(rows.sparkSession, path):
        yield rows
        return
    with scratch_scope():
        yield materialize(rows)


def overwrite_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Like ``write_table``, but without staging. Use only when the existing data is disposable."""
    with setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(path, partitionBy=partition_by)
        )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*map(named, rows.columns)) if partition_by else written_df


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite independent tables under ``output_dir`` concurrently and read them back."""
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(next(iter(tables.values())).sparkSession, writes))
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, for reuse or to truncate its lineage.

    Unlike caching, this survives executor loss and gives Spark accurate size statistics.
    """
    folder = ScratchFolder(rows.sparkSession)
    written_df = overwrite_table(rows, f"{folder.location}/rows", partition_by)
    _scratch_folder_by_df[written_df] = folder
    return written_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _scratch_folder_by_df.pop(df).release()


def materialize_all(
    *dfs: DataFrame, partition_by: str | None = None
) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    writes = [partial(materialize, df, partition_by) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, writes)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a completion marker from ``write_with_marker``."""
    return exists(spark, f"{path}/{_FINISHED}")


def write_with_marker(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table, then write its completion marker."""
    written_df = write_table(rows, path)
    write_note(rows.sparkSession, f"{path}/{_FINISHED}", {"columns": rows.columns})
    return written_df


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write a table idempotently, reusing the output of a previous attempt if it completed."""
    if is_write_complete(rows.sparkSession, path):
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    return write_with_marker(rows, path)
