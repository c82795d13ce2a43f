"""Test the query plan properties that jobs need to scale to large and skewed inputs."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id
from stridebook.operators.frames import skew_join
from stridebook.operators.intervals import with_latest_ending_interval
from stridebook.operators.running import BLOCK_COLUMN, assign_range_blocks
from stridebook.plans.analysis.outings import movement_sessions
from stridebook.plans.ingest.history import build_versions
from stridebook.plans.log.health import health_daily_stats
from stridebook.plans.log.stages import log_since
from stridebook.session import setting
from stridebook.sinks import tables
from stridebook.sources.drive import current_exports
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so small tables use the same join strategies as large ones."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with ExitStack() as stack:
        for name, value in spark_conf.items():
            stack.enter_context(setting(spark, name, value))
        yield


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, as_if_large):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) key", "id"
    )
    means_df = df.groupBy("key").agg(avg("id").alias("mean"))

    def get_max_partition_rows(joined_df) -> int:
        partition_ids = (
            joined_df.select(spark_partition_id(), "id", "mean").toPandas().iloc[:, 0]
        )
        assert len(partition_ids) == 90_000
        return partition_ids.value_counts().max()

    assert get_max_partition_rows(df.join(means_df, "key")) >= 30_000
    assert get_max_partition_rows(skew_join(df, means_df, ["key"])) < 10_000


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_salts_hot_key_without_aqe_skew_handling(spark, as_if_large, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.adaptive.skewJoin.enabled", "false"):
        joined_df = skew_join(df, lookup_df, ["key"], how, spread_by="id")
        assert (
            joined_df.select(spark_partition_id()).toPandas().value_counts().max()
            < 5000
        )
        assert sorted(joined_df.collect()) == sorted(
            df.join(lookup_df, "key", how).collect()
        )


def test_health_records_are_partially_aggregated_before_shuffle(spark, season, plan_of):
    plan = plan_of(health_daily_stats(spark, season))
    assert plan.count("Exchange") == 2
    assert plan.rindex("Exchange") < plan.index("partial_sum")
    assert "Join" not in plan


def test_log_avoids_python_udfs_and_limits_activities_before_shuffle(
    spark, season, plan_of
):
    plan = plan_of(log_since(spark, season), "formatted")
    assert "row_number(), 100, Partial" in plan
    for forbidden_node in (
        "Python",
        "Arrow",
        "SortAggregate",
        "SinglePartition",
        "Broadcast",
    ):
        assert forbidden_node not in plan
    for pruned_column in (
        "activity_name",
        "elapsed_time",
        "last_modified_time",
        "row_id",
    ):
        assert pruned_column not in plan


def test_older_exports_are_dropped_before_shuffle(spark, season, plan_of):
    plan = plan_of(current_exports(spark, season), "formatted")
    assert "EqualTo(file_name,Health Connect.zip)" in plan
    assert "row_number(), 1, Partial" in plan


def test_sessionization_is_computed_once(spark, season, plan_of, monkeypatch):
    original_overwrite = tables.overwrite_table
    plans = []

    def capture_plan_and_overwrite(df, *args):
        plans.append(plan_of(df))
        return original_overwrite(df, *args)

    monkeypatch.setattr(tables, "overwrite_table", capture_plan_and_overwrite)
    plans.append(plan_of(movement_sessions(spark, season)))
    assert sum("_opens" in plan for plan in plans) == 1


def test_sweep_evaluates_time_expression_after_single_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    intervals_df = df.selectExpr("key", "id AS start", "id + 5 AS end")
    plan = plan_of(
        with_latest_ending_interval(df, col("id") * 1000, intervals_df, "key", "id")
    )
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition("Exchange")
    assert "* 1000" in post_shuffle_plan
    assert "Exchange" not in pre_shuffle_plan.partition("Union")[0]


def test_range_blocks_are_balanced_with_skewed_athlete_and_time(spark, many_partitions):
    df = spark.range(80_000).selectExpr(
        "if(id % 4 = 0, id, 0) AS athlete", "0 AS time", "id"
    )
    block_sizes_df = assign_range_blocks(df, df.columns).groupBy(BLOCK_COLUMN).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 15_000


def test_activity_versions_are_contiguous_across_blocks(spark, many_partitions):
    edit_times = [0, 1, 2, 500, 3990]
    snapshots_df = spark.range(4000).selectExpr(
        "1 AS activity_id",
        "1 AS athlete_id",
        "id AS fetched_at",
        "'Run' AS type",
        "double(NULL) AS distance",
        f"size(filter(array{tuple(edit_times)}, edit -> edit <= id)) % 2 AS moving_time",
        "'' AS activity_name",
    )
    versions_df = build_versions(snapshots_df).select(
        "version_no", "valid_from", "valid_to"
    )
    assert_same_rows(versions_df, zip(range(1, 6), edit_times, [*edit_times[1:], None]))
