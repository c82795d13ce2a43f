"""Test generic operators against brute force, on inputs that hit their large-group code paths."""

from collections import Counter
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, nullif, spark_partition_id, zeroifnull

from stridebook.operators.components import connected_components
from stridebook.operators.huber import huber_lines
from stridebook.operators.intervals import (
    join_points_to_intervals,
    with_latest_ending_interval,
)
from stridebook.operators.neighbours import nearest_neighbours
from stridebook.operators.overlaps import aggregate_overlaps
from stridebook.operators.precedence import resolve_by_precedence
from stridebook.operators.quantiles import (
    exact_median,
    exact_percentiles,
    expanding_median,
)
from stridebook.operators.ranking import top_n_per_group
from stridebook.operators.running import with_running_aggregate
from stridebook.operators.series import with_ewma
from stridebook.operators.sweeps import sample_split_points, partition_for_sweep
from stridebook.session import setting
from tests.support.brute_force import huber_loss, minimize_huber_loss
from tests.support.compare import assert_same_rows, collect_rows


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(10_000).selectExpr("id", "id % 2 AS key")
    top_df = top_n_per_group(df, ["key"], [asc("id")], 1500, "rank")
    assert_same_rows(top_df, [(n, n % 2, n // 2 + 1) for n in range(3000)])


@pytest.mark.parametrize("how", ["max", "min", "sum"])
def test_running_aggregates_match_window_functions(spark, many_partitions, how):
    df = spark.range(500).selectExpr(
        "id", "id % 3 AS key", "nullif(hash(id) % 9, 0) AS value"
    )
    agg_expr = getattr(F, how)("value")
    window = Window.partitionBy("key")
    preceding_agg = agg_expr.over(
        window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_agg = zeroifnull(preceding_agg) if how == "sum" else preceding_agg
    expected_df = df.select("*", preceding_agg, agg_expr.over(window))
    result_df = with_running_aggregate(
        df, how, col("value"), keys=["key"], order=["id"]
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.fixture(scope="module")
def readings():
    """Return (key, day, value) rows with dispersed, clustered, tied, negative and null values."""
    rng = Random(3)
    samplers = [
        lambda: rng.uniform(-1e6, 1e6),
        lambda: 5 + rng.random() * 1e-9,
        lambda: float(rng.randrange(-2, 3)),
        lambda: None,
    ]
    return [
        (rng.randrange(4), rng.randrange(30), rng.choice(samplers)())
        for _ in range(900)
    ]


def test_exact_quantiles(spark, readings):
    df = spark.createDataFrame(readings, "key int, day int, value double")
    df = df.withColumn("key", nullif("key", lit(0)))
    groups = {
        key or None: sorted(v for k, _, v in readings if k == key and v is not None)
        for key in range(4)
    }
    assert_same_rows(
        exact_median(df, ["key"], col("value")),
        [(key, len(values), median(values)) for key, values in groups.items()],
    )
    result_df = exact_percentiles(
        df, ["key"], col("value"), {"p1": 1, "p70": 70, "p100": 100}
    )
    assert set(collect_rows(result_df)) == {
        (
            key,
            len(values),
            *(values[(len(values) * p - 1) // 100] for p in (1, 70, 100)),
        )
        for key, values in groups.items()
    }


def test_expanding_median(spark, readings):
    df = spark.createDataFrame(readings, "key int, day int, value double")
    cutoffs = [(key, day) for key in range(5) for day in (-1, 0, 7, 8, 40)]
    histories = {
        (key, cutoff): [
            v for k, day, v in readings if k == key and day <= cutoff and v is not None
        ]
        for key, cutoff in cutoffs
    }
    cutoffs_df = spark.createDataFrame(cutoffs, "key int, cutoff int")
    assert_same_rows(
        expanding_median(df, ["key"], "day", col("value"), cutoffs_df),
        [
            (*key, len(values), median(values))
            for key, values in histories.items()
            if values
        ],
    )


def random_intervals(seed: int, count: int) -> list[tuple[int, int, int, int]]:
    rng = Random(seed)
    starts = [rng.randrange(-60, 200) for _ in range(count)]
    return [
        (n % 2, n, s, s + rng.choice([1, 2, 5, 9, 30, 120]))
        for n, s in enumerate(starts)
    ]


@pytest.mark.parametrize("chunk_rows", [1, 10_000])
def test_overlap_totals(spark, tiny_arrow_batches, many_partitions, chunk_rows):
    periods = random_intervals(1, 80)
    spans = random_intervals(2, 300)
    expected = []
    for key, start, end in {(key, start, end) for key, _, start, end in periods}:
        prorated_amounts = [
            amount
            * (min(end, span_end) - max(start, span_start))
            / (span_end - span_start)
            for span_key, amount, span_start, span_end in spans
            if span_key == key and span_start < end and start < span_end
        ]
        expected.append(
            (key, start, end, len(prorated_amounts), float(sum(prorated_amounts)))
        )
    totals_df = aggregate_overlaps(
        spark.createDataFrame(periods, "key long, period long, start long, end long"),
        spark.createDataFrame(spans, "key long, amount long, start long, end long"),
        "key",
        "amount",
        chunk_rows,
    )
    assert_same_rows(totals_df, expected)


def test_sweep_balances_dense_intervals_without_exploding_long_ones(
    spark, many_partitions
):
    intervals_df = spark.range(30_000).selectExpr(
        "0L AS key",
        "if(id = 0, -1e17, id)::long AS start",
        "if(id = 0, 1e17, id + 5)::long AS end",
    )
    partitioned_df = partition_for_sweep(
        intervals_df, "key", sample_split_points(intervals_df, "key")
    )
    partition_ids = partitioned_df.select(spark_partition_id()).toPandas().iloc[:, 0]
    assert len(partition_ids) < 30_500 and partition_ids.value_counts().max() < 10_000


def test_point_in_interval_join_across_interval_widths(spark):
    rng = Random(5)
    starts = [rng.randrange(-(2**41), 2**41) for _ in range(124)]
    intervals = [
        (n % 3, start, start + 2 ** (n // 2) + n % 2) for n, start in enumerate(starts)
    ]
    points = [
        (key, bound + offset)
        for key, *bounds in intervals
        for bound in bounds
        for offset in (-1, 0)
    ]
    result_df = join_points_to_intervals(
        spark.createDataFrame(intervals, "key long, start long, end long"),
        spark.createDataFrame(points, "key long, at long"),
        "key",
    )
    expected = [
        (*row, ts)
        for row in intervals
        for k, ts in points
        if k == row[0] and row[1] <= ts < row[2]
    ]
    assert_same_rows(result_df, expected)


@pytest.fixture
def tiny_arrow_batches(spark):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        yield


@pytest.mark.parametrize("count", [12, 600])
def test_resolves_overlaps_by_precedence_across_chunks(
    spark, tiny_arrow_batches, count
):
    intervals = [
        (key, interval_id, start, end, end - start if interval_id % 5 else None)
        for key, interval_id, start, end in random_intervals(4, count)
    ]
    id_by_instant = {}
    for key, interval_id, start, end, _ in sorted(
        intervals, key=lambda row: (row[4] or 999, -row[1])
    ):
        for instant in range(start, end):
            id_by_instant.setdefault((key, instant), interval_id)

    df = spark.createDataFrame(
        intervals, "key long, id long, start long, end long, trust int"
    )
    precedence = [("trust", "ascending"), ("id", "descending")]
    resolved_df = resolve_by_precedence(
        df, "key", precedence, sample_split_points(df, "key"), chunk_rows=1
    )
    lengths_df = resolved_df.groupBy("id").agg(F.sum(col("high") - col("low")))
    assert_same_rows(lengths_df, Counter(id_by_instant.values()).items())


def test_connected_components_of_long_chains_with_random_ids(spark):
    ids = Random(1).sample(range(10_000), 300)
    chains = [ids[:2], ids[2:40], ids[40:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(-1, -1)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_huber_regression_converges_on_difficult_distributions(spark):
    rng = np.random.default_rng(1)
    y_generators = [
        lambda x: 150 + 0.3 * x + rng.normal(0, 1.5, len(x)),
        lambda x: 150 + 30 * rng.standard_cauchy(len(x)),
        lambda x: rng.choice([0.15, 330.0], len(x)) + rng.normal(0, 0.01, len(x)),
        lambda x: np.where(x > 0, 100.0, 2000.0),
        lambda x: 150 - x,
    ]
    series = []
    for size in (5, 6, 40, 3000):
        for generate_y in y_generators:
            x = np.r_[np.arange(5), rng.integers(-80, 80, size - 5)] / 7
            series.append((x, generate_y(x)))
    points = [
        (key, float(x), float(y))
        for key, pair in enumerate(series)
        for x, y in zip(*pair)
    ]

    df = spark.createDataFrame(points, "key long, x double, y double")
    df = df.withColumn("point_id", F.hash("x", "y"))
    fits = sorted(collect_rows(huber_lines(df, "key", 2.0)))
    for (_, size, intercept, slope, loss, converged), (x, y) in zip(
        fits, series, strict=True
    ):
        assert converged and size == len(x)
        assert loss == pytest.approx(
            huber_loss(y - intercept - slope * x), rel=1e-9, abs=1e-9
        )
        assert loss == pytest.approx(minimize_huber_loss(x, y), rel=1e-8, abs=1e-6)

    single_pass_fits = huber_lines(df, "key", 2.0, max_passes=1).collect()
    assert len(single_pass_fits) == len(series) and not all(
        fit.is_final for fit in single_pass_fits
    )


def test_nearest_neighbours_with_many_duplicate_points(spark):
    rng = np.random.default_rng(2)
    vectors = rng.gamma(4, 5, (3000, 1)) * rng.gamma(6, 1 / 6, (3000, 26))
    vectors[:1000] = vectors[0]
    axes = pa.array([range(26)] * 3000, pa.list_(pa.int32()))
    points = pa.table({"id": range(3000), "axes": axes, "values": vectors.tolist()})

    knn_pdf = nearest_neighbours(
        spark.createDataFrame(points), 5, region_points=200
    ).toPandas()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert knn_pdf.groupby("id").peer.nunique().tolist() == [5] * 3000
    assert (knn_pdf.id != knn_pdf.peer).all()
    assert np.allclose(
        knn_pdf.gap, np.linalg.norm(vectors[knn_pdf.id] - vectors[knn_pdf.peer], axis=1)
    )
    assert (knn_pdf.gap <= 1.1 * kth_distances[knn_pdf.id]).mean() >= 0.98


def test_ewma_is_numerically_stable_over_decades(spark):
    daily_df = spark.range(8000).selectExpr(
        "1 AS athlete_id",
        "date_add(DATE'1965-01-01', int(id)) AS day",
        "double(if(id % 3000 < 1000, id % 7, 0)) AS load",
    )
    ewma_df = with_ewma(daily_df, "day", col("load"), {"mean": 7}).orderBy("day")
    expected = 0.0
    for _, _, load, actual in collect_rows(ewma_df):
        expected = expected * 6 / 7 + load / 7
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize(
    "drawn_from", ["true", "key = 0", "key = 1 AND time < 9", "false"]
)
def test_latest_ending_interval_is_independent_of_split_points(
    spark, many_partitions, drawn_from
):
    rng = Random(5)
    keys = [0, 0, 1, 2, None]
    times = range(-20, 200)
    points = [
        (rng.choice(keys), n % 300, rng.choice([*times, None])) for n in range(900)
    ]
    starts = [(rng.choice([0, 1, 3, None]), rng.choice(times)) for _ in range(400)]
    intervals = [(key, start, start + rng.randrange(30)) for key, start in starts]
    df = spark.createDataFrame(points * 2, "key long, id long, time long")
    intervals_df = spark.createDataFrame(intervals, "key long, start long, end long")

    def get_max_end(key, time):
        ends = (end for k, start, end in intervals if k == key and start <= time)
        return None if time is None else max(ends, default=None)

    result_df = with_latest_ending_interval(
        df, col("time"), intervals_df, "key", "id", placed_like=df.where(drawn_from)
    )
    expected = [
        (key, n, time, get_max_end(key, time))
        for key, n, time in points * 2
        if key is not None
    ]
    assert_same_rows(result_df.select(*df.columns, "reach.end"), expected)
