"""Daily time series with at most one row per athlete and date, which bounds every window's size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

# Small enough that decay ** -_BLOCK_DAYS does not overflow a double for any decay >= 0.5.
_BLOCK_DAYS = 512


def daily_window(date_col: str) -> WindowSpec:
    """Return a window partitioned by athlete and ordered by date."""
    return Window.partitionBy("athlete_id").orderBy(date_col)


def fill_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Forward-fill the missing dates between each athlete's rows.

    Adds ``days_after``, the days since the last original row (0 on original rows), and
    ``days_to_next``, the days between that row and the next original row.
    """
    days_to_next = coalesce(
        datediff(lead(date_col).over(daily_window(date_col)), date_col), lit(1)
    )
    return (
        df.withColumn("days_to_next", days_to_next)
        .withColumn("days_after", explode(sequence(lit(0), col("days_to_next") - 1)))
        .withColumn(date_col, date_add(date_col, "days_after"))
    )


def with_ewma(
    df: DataFrame, date_col: str, value: Column, spans: dict[str, int]
) -> DataFrame:
    """Add an exponentially weighted moving average for each column name and span n in ``spans``.

    The daily recurrence ``ewma[t] = ewma[t-1] * (n-1)/n + value[t]/n`` is computed as a running sum
    of values scaled by powers of the decay factor. Exponents reset in each block of days to avoid
    overflow, and the decayed totals of earlier blocks are then added in.
    """
    epoch_day = unix_date(col(date_col))
    block_offset = pmod(epoch_day, lit(_BLOCK_DAYS))
    block_start = epoch_day - block_offset
    block_window = Window.partitionBy("athlete_id", block_start).orderBy(date_col)
    preceding_window = daily_window(date_col).rowsBetween(Window.unboundedPreceding, -1)
    decays = {name: lit((span - 1) / span) for name, span in spans.items()}

    def compute_ewma(name: str) -> Column:
        block = struct(block_start.alias("origin"), col(name).alias("total"))
        prev_blocks = collect_list(when(col("_ends_block"), block)).over(
            preceding_window
        )
        return aggregate(
            prev_blocks,
            col(name) * F.pow(decays[name], block_offset),
            lambda acc, prev: acc
            + prev.total * F.pow(decays[name], epoch_day - prev.origin),
        )

    block_totals = {
        name: F.sum(value / span * F.pow(decays[name], -block_offset)).over(
            block_window
        )
        for name, span in spans.items()
    }
    return (
        df.withColumn(
            "_ends_block", lead(block_start).over(daily_window(date_col)) != block_start
        )
        .withColumns(block_totals)
        .withColumns({name: compute_ewma(name) for name in spans})
        .drop("_ends_block")
    )
