"""Upsert metrics into training log spreadsheets, preserving athletes' custom columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from stridebook.defaults import AS_OF, LOG_ACTIVITIES, LOG_SINCE, SHEET_NAME, TAB_NAME
from stridebook.functions.clock import parse_date
from stridebook.operators.log import LOG_METRICS
from stridebook.operators.running import with_row_number
from stridebook.plans.log.training import build_log
from stridebook.plans.sheets import tabs
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_tables
from stridebook.sources.drive import log_spreadsheets
from stridebook.sources.tables import DRIVE_FILES, SHEET_ROWS

_ENTRY_KEY = ["athlete_id", "file_id", "date", "seq"]


def with_custom_columns(
    targets: DataFrame, sheet_rows: DataFrame, tab_name: str
) -> DataFrame:
    """Add ``own_columns``, the index and header of each custom column the athlete added.

    Also adds ``width``, the number of header cells.
    """
    headers = sheet_rows.filter((col("tab_name") == tab_name) & (col("row_no") == 1))

    def to_header_struct(name: Column, index: Column) -> Column:
        return struct(index.alias("place"), coalesce(name, lit("")).alias("header"))

    custom_columns = F.filter(
        transform(coalesce("cells", array()), to_header_struct),
        lambda cell: (cell.place > 0) & ~cell.header.isin(tabs.METRIC_HEADERS),
    )
    joined = targets.join(headers, "file_id", "left")
    width = greatest(array_size("cells"), lit(1))
    return joined.select(
        *targets.columns, custom_columns.alias("own_columns"), width.alias("width")
    )


def merge_entries(
    log: DataFrame, targets: DataFrame, dated_rows: DataFrame
) -> DataFrame:
    """Full outer join log rows and sheet rows on date and ``seq``, the row number within a date.

    An unmatched sheet row is kept, with null metrics, if it has a value in any custom column.
    """
    day_window = Window.partitionBy("athlete_id", "date").orderBy("activity_id")
    log_entries = (
        log.withColumn("seq", row_number().over(day_window))
        .join(targets, "athlete_id")
        .select(*_ENTRY_KEY, *LOG_METRICS, lit(True).alias("in_log"))
    )

    def get_cell(column: Column) -> Column:
        return get("cells", column.place)

    def format_cell(column: Column) -> Column:
        return when(
            get_cell(column) != "", concat(column.header, lit("="), get_cell(column))
        )

    custom_values = dated_rows.select(
        "athlete_id",
        "file_id",
        "date",
        "row_no",
        transform("own_columns", get_cell).alias("own_values"),
        array_compact(transform("own_columns", format_cell)).alias("own_cells"),
    )
    sheet_entries = with_row_number(
        custom_values, "seq", keys=["file_id", "date"], order=["row_no"]
    ).drop("row_no")
    return (
        log_entries.join(sheet_entries, _ENTRY_KEY, "full")
        .filter(col("in_log") | (array_size("own_cells") > 0))
        .withColumn("seq", col("seq").cast("int"))
        .withColumns(
            {name: coalesce(name, array()) for name in ("own_values", "own_cells")}
        )
        .drop("in_log")
    )


def sheet_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_name: str = SHEET_NAME,
    tab_name: str = TAB_NAME,
    as_of: date = AS_OF,
    limit: int = LOG_ACTIVITIES,
    since: date = LOG_SINCE,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest metrics into each log spreadsheet, preserving custom columns.

    Writes the updated copy of ``sheet_rows`` and a ``quarantine`` table with the original rows
    that would lose data in the rewritten tab: 'no_date' for rows without a valid date, and
    'no_header' for rows with a cell beyond the last header. Returns the merged rows, with custom
    cells formatted as 'header=cell'.
    """
    output_dir = job_folder(spark, "sheet_upsert", output)
    sheet_rows = SHEET_ROWS.read(spark, data_dir)
    spreadsheets = log_spreadsheets(DRIVE_FILES.read(spark, data_dir), sheet_name)
    targets = materialize(with_custom_columns(spreadsheets, sheet_rows, tab_name))
    log = build_log(
        spark, data_dir, as_of, limit, since, athletes=targets.select("athlete_id")
    )

    data_rows = tabs.target_tabs(sheet_rows, targets, tab_name).filter("row_no > 1")
    data_rows = data_rows.withColumn("date", parse_date(get("cells", 0)))
    used_width = tabs.cells_used("cells")
    reason = when(isnull("date") & (used_width > 0), "no_date").when(
        used_width > col("width"), "no_header"
    )
    rows_with_reason = data_rows.select(
        "athlete_id", *sheet_rows.columns, reason.alias("reason")
    )

    merged = materialize(
        merge_entries(log, targets, data_rows.filter("date IS NOT NULL"))
    )
    write_tables(
        output_dir,
        sheet_rows=_rewrite_tabs(sheet_rows, targets, tab_name, merged),
        quarantine=rows_with_reason.filter("reason IS NOT NULL"),
    )
    return merged.drop("own_values")


def _rewrite_tabs(
    sheet_rows: DataFrame, targets: DataFrame, tab_name: str, merged: DataFrame
) -> DataFrame:
    header = concat(tabs.header_values(), "own_columns.header")
    numbered = with_row_number(merged, "place", keys=["file_id"], order=["date", "seq"])
    values = concat(tabs.log_values(), "own_values")
    return tabs.replace_tabs(
        sheet_rows,
        targets,
        tab_name,
        tabs.tab_rows(targets, tab_name, lit(1), header),
        tabs.tab_rows(numbered, tab_name, col("place") + 1, values),
    )
