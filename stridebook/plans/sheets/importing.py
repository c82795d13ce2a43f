"""Import log spreadsheets into a table before an update overwrites them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnull,
    lit,
    nullif,
    size,
    struct,
    to_json,
    transform,
    when,
)

from stridebook.defaults import SHEET_NAME, TAB_NAME
from stridebook.functions.clock import parse_date
from stridebook.operators.frames import anti_join, union_by_name
from stridebook.operators.log import LOG_METRICS
from stridebook.plans.sheets.tabs import target_tabs
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_tables
from stridebook.sources.drive import log_spreadsheets
from stridebook.sources.tables import DRIVE_FILES, SHEET_ROWS

_ROW_KEY = ["athlete_id", "file_id", "row_no"]
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def sheet_log_import(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_name: str = SHEET_NAME,
    tab_name: str = TAB_NAME,
    output: str | None = None,
) -> DataFrame:
    """Import each log tab's dated rows into a typed table, including days no longer in any source.

    Metric columns are resolved by header. ``bad_cells`` counts a row's non-empty metric cells that
    are not finite numbers. Writes ``log``, ``quarantine`` (those cells, plus rows without a valid
    date) and ``without_sheet`` (athletes with no matching spreadsheet).
    """
    folder = job_folder(spark, "sheet_log_import", output)
    files = DRIVE_FILES.read(spark, data_dir)
    sheet_rows = SHEET_ROWS.read(spark, data_dir)
    targets = log_spreadsheets(files, sheet_name)
    headers = sheet_rows.filter((col("tab_name") == tab_name) & (col("row_no") == 1))
    layouts = headers.join(targets, "file_id").select(
        "athlete_id", "file_id", _metric_columns().alias("column_nos")
    )

    data_rows = target_tabs(
        sheet_rows.filter("row_no > 1"), materialize(layouts), tab_name
    )
    data_rows = data_rows.withColumns(
        {
            "date": parse_date(get("cells", 0)),
            "metrics": transform("column_nos", _read_metric),
        }
    ).withColumn(
        "bad", F.filter("metrics", lambda cell: (cell.text != "") & cell.value.isNull())
    )
    dated = data_rows.filter("date IS NOT NULL")
    undated = data_rows.filter(
        isnull("date") & exists("cells", lambda cell: cell != "")
    )

    metric_values = (
        col("metrics")[i].value.alias(name) for i, name in enumerate(LOG_METRICS)
    )
    quarantine_dfs = [
        dated.select(*_ROW_KEY, lit("no_number").alias("reason"), inline("bad")).drop(
            "value"
        ),
        undated.select(
            *_ROW_KEY, lit("no_date").alias("reason"), to_json("cells").alias("text")
        ),
    ]
    return write_tables(
        folder,
        log=dated.select(
            *_ROW_KEY, "date", *metric_values, size("bad").alias("bad_cells")
        ),
        quarantine=union_by_name(quarantine_dfs),
        without_sheet=anti_join(
            files[["athlete_id"]].distinct(), targets[["athlete_id"]]
        ),
    )["log"]


def _metric_columns() -> Column:
    """Return each metric's first 1-based header position after column 1, or null if absent."""

    def find_column_no(name: str) -> Column:
        position = array_position(F.slice("cells", 2, size("cells")), name)
        return (nullif(position, lit(0)) + 1).cast("int")

    columns = {name: find_column_no(name) for name in LOG_METRICS}
    # Fall back to the legacy header used in logs of athletes without runs.
    columns["distance_miles_hc"] = coalesce(
        columns["distance_miles_hc"], find_column_no("distance_miles")
    )
    return array(*columns.values())


def _read_metric(column_no: Column) -> Column:
    text = get("cells", column_no - 1)
    number = when(text.rlike(_JSON_NUMBER), text.try_cast("double"))
    value = when(F.abs(number) < float("inf"), number)
    return struct(
        column_no.alias("column_no"), text.alias("text"), value.alias("value")
    )
