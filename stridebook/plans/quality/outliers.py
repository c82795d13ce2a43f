"""Detect weight outliers against a rolling median, such as values entered in the wrong unit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from stridebook.operators.frames import skew_join
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.quantiles import exact_median
from stridebook.sources.tables import WEIGHINGS

NEIGHBOUR_DAYS = 14
MIN_NEIGHBOURS = 3


def _is_outlier(weight: Column, median: Column) -> Column:
    """Return whether a weight deviates from the median by more than 20%."""
    return 5 * F.abs(weight - median) > median


def _find_candidate_days(weighings: DataFrame) -> DataFrame:
    """Prefilter to days that may contain an outlier, using daily count, minimum and maximum.

    The medians for which a day has no outliers form a single range. If more than half of the
    weights in its window lie in that range then so does their median, and the day can be pruned.
    """
    daily_stats = weighings.groupBy(*HEALTH_DAY_KEY).agg(
        count("*").alias("size"),
        F.min("weight").alias("low"),
        F.max("weight").alias("high"),
    )
    window = (
        Window.partitionBy("athlete_id")
        .orderBy(unix_date("local_date"))
        .rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    )

    def add_in_range_count(acc: Column, other: Column) -> Column:
        out_of_range = _is_outlier(col("high"), other.low) | _is_outlier(
            col("low"), other.high
        )
        return acc + when(out_of_range, 0).otherwise(other["size"])

    in_range_count = aggregate("others", lit(0).cast("long"), add_in_range_count)
    return (
        daily_stats.withColumns(
            {
                "others": collect_list(struct("size", "low", "high")).over(window),
                "neighbours": F.sum("size").over(window),
            }
        )
        .filter(col("neighbours") >= MIN_NEIGHBOURS)
        .filter(2 * in_range_count <= col("neighbours"))
        .select(*HEALTH_DAY_KEY)
    )


def find_outliers(weighings: DataFrame) -> DataFrame:
    """Return weight records that deviate from the exact rolling median by more than 20%."""
    valid_weighings = WEIGHINGS.dated(weighings.filter("weight IS NOT NULL"))
    weight_counts = valid_weighings.groupBy(
        "athlete_id", col("local_date").alias("weighed_on"), "weight"
    ).count()
    window_dates = sequence(
        date_sub("local_date", NEIGHBOUR_DAYS), date_add("local_date", NEIGHBOUR_DAYS)
    )
    neighbours = (
        _find_candidate_days(valid_weighings)
        .withColumn("weighed_on", explode(window_dates))
        .join(weight_counts, ["athlete_id", "weighed_on"])
    )
    medians = exact_median(
        neighbours, HEALTH_DAY_KEY, col("weight"), copies=col("count")
    )
    return (
        skew_join(valid_weighings, medians, HEALTH_DAY_KEY, spread_by="row_id")
        .filter(_is_outlier(col("weight"), col("median")))
        .select(
            "athlete_id",
            "row_id",
            "local_date",
            "weight",
            col("median").alias("median_weight"),
            col("size").alias("neighbours"),
        )
    )


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weight entry errors, such as wrong units, that would distort the daily mean."""
    return find_outliers(WEIGHINGS.read(spark, data_dir))
