"""Preview the data loss from overwriting the log tabs, without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnull, posexplode, when

from stridebook.defaults import SHEET_NAME, TAB_NAME
from stridebook.functions.clock import parse_date
from stridebook.plans.sheets.tabs import METRIC_HEADERS, target_tabs
from stridebook.sources.drive import log_spreadsheets
from stridebook.sources.tables import DRIVE_FILES, SHEET_ROWS

_NUMBER = r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"


def find_manual_cells(tab_rows: DataFrame) -> DataFrame:
    """Return non-empty data cells that cannot have come from the log, classified by ``kind``."""
    cells = tab_rows.select(
        "athlete_id",
        "file_id",
        "row_no",
        parse_date(get("cells", 0)).alias("date"),
        posexplode("cells").alias("place", "cell"),
    ).filter("cell != ''")
    headers = cells.filter("row_no = 1").select(
        "file_id", "place", col("cell").alias("header")
    )
    kind = (
        when(isnull("date"), "undated_row")
        .when(col("place") == 0, None)
        .when(~col("header").isin(METRIC_HEADERS), "own_column")
        .when(~col("cell").rlike(_NUMBER), "text_in_metric")
    )
    return (
        cells.filter("row_no > 1")
        .join(headers, ["file_id", "place"], "left")
        .fillna("", ["header"])
        .withColumn("kind", kind)
        .filter("kind IS NOT NULL")
    )


def sheet_overwrite_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_name: str = SHEET_NAME,
    tab_name: str = TAB_NAME
) -> DataFrame:
    """Count the manually entered cells that ``sheet_update`` would overwrite, per log tab column.

    ``kind`` is 'undated_row' for any cell in a row without a valid date, 'own_column' for a cell in
    a user-defined column, and 'text_in_metric' for a non-numeric metric value. Of these,
    ``sheet_upsert`` preserves user-defined columns up to the last header. It quarantines undated
    rows and rows with a cell beyond the last header.
    """
    targets = log_spreadsheets(DRIVE_FILES.read(spark, data_dir), sheet_name)
    column_no = (col("place") + 1).alias("column_no")
    return (
        find_manual_cells(
            target_tabs(SHEET_ROWS.read(spark, data_dir), targets, tab_name)
        )
        .groupBy("athlete_id", "file_id", column_no, "header", "kind")
        .agg(count("*").alias("cell_count"), F.min("row_no").alias("first_row_no"))
    )
