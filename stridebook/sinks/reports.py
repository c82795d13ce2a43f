"""CSV writers for full-precision exports and human-readable reports rounded to one decimal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebook.functions.values import one_decimal
from stridebook.sinks.tables import staged_for


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that have a header row, and return the written data.

    Nulls are written as empty fields. The files are read back with the schema of ``df``. If
    computing ``df`` fails, the existing files are left unchanged.
    """
    with staged_for(path, df) as staged_df:
        staged_df.write.mode("overwrite").csv(path, header=True)
    return df.sparkSession.read.csv(
        path, schema=df.schema, header=True, mode="FAILFAST"
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Format every double column as a string with one decimal place."""
    return df.withColumns(
        {name: one_decimal(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def write_report(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a sorted, human-readable CSV report with doubles rounded to one decimal place."""
    with staged_for(path, df) as staged_df:
        format_for_display(staged_df.orderBy(*order_by)).write.mode("overwrite").csv(
            path, header=True
        )
