"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_SALT_BUCKETS = 1024


def validate_count(count: int) -> None:
    """Raise ``ValueError`` if the row count is negative."""
    if count < 0:
        raise ValueError(f"a number of rows cannot be negative, got {count}")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based rank in ``rank_col`` if given.

    For small ``n``, Spark applies the group limit before the shuffle. For larger ``n`` it does not,
    so a salted first pass is used instead. Either way, no task receives all of a large group.
    """
    validate_count(n)

    def limit_groups(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("_place", row_number).filter(col("_place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_groups(df, [*keys, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))])
    top_n = limit_groups(df, keys)
    return (
        top_n.withColumnRenamed("_place", rank_col)
        if rank_col
        else top_n.drop("_place")
    )
