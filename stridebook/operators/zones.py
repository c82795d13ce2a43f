"""Convert timestamps to each athlete's local time zone, accounting for daylight saving time."""

import zoneinfo
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_utc_timestamp,
    lit,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
)

from stridebook.functions.clock import DAY_MS, date_from_ms
from stridebook.operators.frames import skew_join
from stridebook.sinks.tables import materialize

# IANA names missing from Java's zone list, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def athlete_zones(athletes: DataFrame) -> DataFrame:
    """Return the athletes whose ``time_zone`` exactly matches an IANA name.

    Spark would also accept offsets and abbreviations, and fail the job on anything else.
    """
    quoted_zones = ", ".join(
        f"'{name}'" for name in _supported_zones(athletes.sparkSession)
    )
    zones = athletes.select("athlete_id", "time_zone").replace(
        _ZONE_ALIASES, subset=["time_zone"]
    )
    return zones.filter(f"time_zone IN ({quoted_zones})")


def with_zone_date(df: DataFrame, time_col: str, athletes: DataFrame) -> DataFrame:
    """Add ``zone_date``, the athlete's local date for ``time_col`` (epoch ms); null if no zone.

    Spark parses the zone name for every row, which dominates the cost. Offsets are therefore
    precomputed per zone and day, and computed per row only on days with an offset transition.
    """
    zones = athlete_zones(athletes)
    zone_names = [name for (name,) in zones.select("time_zone").distinct().collect()]
    dated = df.withColumn("utc_date", date_from_ms(col(time_col)))

    day_start = unix_date("utc_date").cast("long") * DAY_MS
    start_offset = _offset_ms(day_start)
    end_offset = _offset_ms(day_start + DAY_MS)
    offsets = materialize(
        dated.select("utc_date")
        .distinct()
        .withColumn("time_zone", explode(lit(zone_names).cast("array<string>")))
        .withColumns(
            {"offset": start_offset, "clocks_change": start_offset != end_offset}
        )
    )
    offset = when(col("clocks_change"), _offset_ms(col(time_col))).otherwise(
        col("offset")
    )
    joined = skew_join(dated, zones, ["athlete_id"], "left", spread_by="row_id")
    return skew_join(
        joined, offsets, ["time_zone", "utc_date"], "left", spread_by="row_id"
    ).select(*df.columns, date_from_ms(col(time_col) + offset).alias("zone_date"))


def _offset_ms(epoch_ms: Column) -> Column:
    local_time = from_utc_timestamp(timestamp_millis(epoch_ms), col("time_zone"))
    return unix_millis(local_time) - epoch_ms


@cache
def _supported_zones(spark: SparkSession) -> list[str]:
    java_zones = spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    return sorted(
        zoneinfo.available_timezones() & set(java_zones.strip("[]").split(", "))
    )
