"""Count and quarantine invalid records in the health record tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from stridebook.operators.frames import skew_join, union_by_name
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import write_table
from stridebook.sources.tables import ATHLETES, RECORD_TABLES, SOURCE_APPS, RecordTable


def _checks(table: RecordTable) -> dict[str, Column]:
    """Map each data quality check's name to its failure condition."""
    if "time" in table.columns:
        has_invalid_time = isnull("time")
    else:
        has_invalid_time = coalesce(col("end_time") < col("start_time"), lit(True))
    return {
        "no_local_time": isnull(table.local_time),
        "no_value": isnull(table.value),
        "negative_value": col(table.value) < 0,
        "bad_time": has_invalid_time,
        "unknown_athlete": isnull("athlete_known"),
        "unknown_app": isnull("app_known"),
    }


def failing_records(
    table: RecordTable, records: DataFrame, athletes: DataFrame, apps: DataFrame
) -> DataFrame:
    """Return records that fail any check, with all source columns and their ``failed_checks``."""
    failed_checks = array(
        *(when(condition, name) for name, condition in _checks(table).items())
    )
    known_athletes = athletes.selectExpr("athlete_id", "true AS athlete_known")
    known_apps = apps.selectExpr("app_info_id", "true AS app_known")
    return (
        skew_join(records, known_athletes, ["athlete_id"], "left", spread_by="row_id")
        .join(known_apps, "app_info_id", "left")
        .filter(greatest(*_checks(table).values()))
        .select(
            lit(table.name).alias("table_name"),
            array_compact(failed_checks).alias("failed_checks"),
            *table.columns,
        )
    )


def record_quality_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count data quality failures in the three health record tables upstream of the log.

    Raises if a table does not match its declared schema. Invalid records go to ``quarantine``.
    Returns one row per table and check, even when nothing fails.
    """
    folder = job_folder(spark, "record_quality_audit", output)
    athletes = ATHLETES.read(spark, data_dir)
    apps = SOURCE_APPS.read(spark, data_dir)
    invalid_dfs, row_count_dfs = [], []
    for table in RECORD_TABLES:
        table.check(spark, data_dir)
        records = table.read(spark, data_dir)
        invalid_dfs.append(failing_records(table, records, athletes, apps))
        row_count_dfs.append(
            records.agg(count("*").alias("total_rows")).select(
                lit(table.name).alias("table_name"),
                explode(lit(list(_checks(table)))).alias("check_name"),
                "total_rows",
            )
        )

    check_key = ["table_name", "check_name"]
    failure_counts = (
        write_table(union_by_name(invalid_dfs), f"{folder}/quarantine")
        .withColumn("check_name", explode("failed_checks"))
        .groupBy(*check_key)
        .agg(
            count("*").alias("failed_rows"),
            count_distinct("athlete_id").alias("athlete_count"),
        )
    )
    report = (
        union_by_name(row_count_dfs).join(failure_counts, check_key, "left").fillna(0)
    )
    return report.select(*check_key, "failed_rows", "total_rows", "athlete_count")
