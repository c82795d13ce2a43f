"""Source freshness and sync latency metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
)

from stridebook.defaults import AS_OF
from stridebook.functions.clock import DAY_MS
from stridebook.operators import activities
from stridebook.operators.frames import union_by_name
from stridebook.operators.quantiles import exact_percentiles
from stridebook.sources.tables import (
    ACTIVITIES,
    ATHLETES,
    SOURCE_APPS,
    SPANS,
    STEPS,
    WEIGHINGS,
)

STALE_AFTER_DAYS = 7
LATE_AFTER_MS = DAY_MS


def compute_freshness(
    sources: dict[str, DataFrame], athletes: DataFrame, as_of: date
) -> DataFrame:
    """Compute freshness per athlete and source from ``athlete_id`` and ``local_date``.

    Every athlete in ``athletes`` is also included, even if they have no records in any source.
    """
    eligible_date = when(col("local_date") <= as_of, col("local_date")).alias(
        "local_date"
    )
    tagged_dfs = [
        df.select("athlete_id", lit(name).alias("source_name"), eligible_date)
        for name, df in sources.items()
    ]

    def build_source_stats(name: str) -> Column:
        source_date = when(col("source_name") == name, col("local_date"))
        return struct(
            lit(name).alias("source_name"),
            F.max(source_date).alias("last_date"),
            datediff(lit(as_of), F.max(source_date)).alias("days_silent"),
            count(source_date).alias("active_days"),
        )

    status = (
        when(isnull("last_date"), "never")
        .when(col("days_silent") > STALE_AFTER_DAYS, "stale")
        .otherwise("fresh")
    )
    return (
        union_by_name([*tagged_dfs, athletes.select("athlete_id")])
        .distinct()
        .groupBy("athlete_id")
        .agg(array(*map(build_source_stats, sources)).alias("records"))
        .select("athlete_id", inline("records"))
        .withColumn("status", status)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the freshness of each athlete's sources to identify stale ones."""
    tables = {"weight": WEIGHINGS, "distance": SPANS, "steps": STEPS}
    sources = {
        name: table.read(spark, data_dir).select("athlete_id", table.local_date)
        for name, table in tables.items()
    }
    fetched = ACTIVITIES.read(spark, data_dir)
    sources["activities"] = activities.get_latest_activities(fetched).select(
        "athlete_id", col("start_date_local").cast("date").alias("local_date")
    )
    athletes = ATHLETES.read(spark, data_dir)[["athlete_id"]].union(
        fetched[["athlete_id"]]
    )
    return compute_freshness(sources, athletes, as_of)


def sync_lag() -> Column:
    """Return the milliseconds between a span's end and when the phone stored it."""
    return try_subtract("last_modified_time", "end_time")


def lag_by_app(spans: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute exact sync lag percentiles per app; spans with a null app id form their own group."""
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    lags = spans.select("app_info_id", sync_lag().alias("lag")).filter(
        "lag IS NOT NULL"
    )
    totals = lags.groupBy(col("app_info_id").alias("app")).agg(
        count("*").alias("span_count"),
        count_if(col("lag") > LATE_AFTER_MS).alias("late_spans"),
        F.max("lag").alias("max_ms"),
    )
    return (
        exact_percentiles(lags, ["app_info_id"], col("lag"), percentiles)
        .join(totals, col("app_info_id").eqNullSafe(col("app")))
        .join(apps, "app_info_id", "left")
        .select(
            "app_info_id",
            "app_name",
            "span_count",
            "late_spans",
            *percentiles,
            "max_ms"
        )
    )


def sync_lag_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sync lag per app, for sizing the lookback window of a daily refresh."""
    return lag_by_app(SPANS.read(spark, data_dir), SOURCE_APPS.read(spark, data_dir))
