"""Test approximation and optimisation jobs against exact brute-force results."""

from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from statistics import fmean

import numpy as np
import pytest

from stridebook.plans.analysis.weeks import mileage_phases
from stridebook.plans.analysis.weight import robust_weight_trend
from stridebook.plans.population.peers import similar_athletes
from stridebook.plans.population.sketches import (
    estimate_active_athletes,
    approx_active_athletes,
    approx_heavy_writers,
    approx_pace_quantiles,
    daily_sketches,
    find_heavy_writers,
)
from tests.support.brute_force import huber_loss, minimize_huber_loss
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import make_activity, write_tables


def get_weekly_miles(data_dir: str) -> dict[int, dict[date, float]]:
    miles_by_athlete = defaultdict(dict)
    sql = "SELECT athlete_id, week_start, sum(distance_miles) FROM runs WHERE distance > 0"
    for athlete_id, week, miles in query(data_dir, f"{sql} GROUP BY ALL"):
        miles_by_athlete[athlete_id][week] = miles
    return miles_by_athlete


def test_approx_active_athletes_match_exact_counts(spark, data_dir):
    exact_sql = """
        WITH active AS (
            SELECT athlete_id, local_date FROM weighings
            UNION SELECT athlete_id, local_date FROM spans
            UNION SELECT athlete_id, local_date FROM step_spans
        )
        SELECT day, count(DISTINCT athlete_id) FILTER (day = local_date),
               count(DISTINCT athlete_id) FILTER (day - local_date < 7), count(DISTINCT athlete_id)
        FROM (SELECT DISTINCT local_date AS day FROM active)
        JOIN active ON day - local_date BETWEEN 0 AND 27 GROUP BY day
    """
    assert_same_rows(
        approx_active_athletes(spark, data_dir), query(data_dir, exact_sql)
    )


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    records_df = spark.range(400_000).selectExpr(
        "id % 300000 AS athlete_id",
        "date_add(DATE'2025-01-01', int(id / 200000)) AS local_date",
    )
    sketches_df = daily_sketches(records_df)
    _, second_day = sorted(
        collect_rows(estimate_active_athletes(sketches_df.union(sketches_df)))
    )
    assert second_day[1:] == pytest.approx((200_000, 300_000, 300_000), rel=0.05)


def test_pace_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', date)::DATE,
               CASE WHEN distance < 10000 THEN 'short' WHEN distance < 21097.5 THEN 'medium'
                    ELSE 'long' END,
               list(minutes_per_mile)
        FROM runs WHERE is_timed GROUP BY ALL
    """
    groups = {row[:2]: np.array(row[2]) for row in query(data_dir, exact_sql)}
    estimates = collect_rows(approx_pace_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(p)) for key, p in groups.items()]
    )
    for month, band, count, *quantiles in estimates:
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (groups[month, band] < estimate).sum() <= (
                probability + 0.01
            ) * count + 1
            assert (groups[month, band] <= estimate).sum() >= (
                probability - 0.01
            ) * count - 1


def test_heavy_writers_respect_frequency_thresholds(spark, data_dir):
    union_sql = "FROM spans UNION ALL BY NAME FROM step_spans"
    counts = query(
        data_dir,
        f"SELECT athlete_id, app_info_id, count(*) FROM ({union_sql}) GROUP BY ALL",
    )
    total = sum(row[2] for row in counts)
    actual = set(collect_rows(approx_heavy_writers(spark, data_dir)))
    assert {(*row, total) for row in counts if row[2] >= 0.002 * total} <= actual
    assert actual <= {(*row, total) for row in counts if row[2] >= 0.001 * total}


def test_finds_heavy_writers_when_cardinality_exceeds_sketch_capacity(spark):
    records_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1002 = 1 THEN -2 ELSE id END AS athlete_id",
        "CAST(NULL AS bigint) AS app_info_id",
    )
    assert collect_rows(find_heavy_writers(records_df)) == [
        (-1, None, pytest.approx(2000, abs=1000), 1_000_000)
    ]


def test_similar_athletes_are_within_10_percent_of_exact_nearest_neighbours(
    spark, data_dir
):
    vectors = get_weekly_miles(data_dir)

    def euclidean_distance(left, right) -> float:
        return (
            sum((left.get(week, 0) - right.get(week, 0)) ** 2 for week in left | right)
            ** 0.5
        )

    actual = collect_rows(similar_athletes(spark, data_dir))
    num_within_tolerance = 0
    for athlete_id, vector in vectors.items():
        distances = sorted(
            (euclidean_distance(vector, vectors[peer]), peer)
            for peer in vectors
            if peer != athlete_id
        )
        rows = [row for row in actual if row[0] == athlete_id]
        neighbours = [
            (dist, peer) for dist, peer in distances if peer in {row[2] for row in rows}
        ]
        assert len(neighbours) == len(distances[:5])
        assert_same_rows(
            rows,
            [
                (athlete_id, rank, peer, dist)
                for rank, (dist, peer) in enumerate(neighbours, 1)
            ],
        )
        num_within_tolerance += sum(
            dist <= 1.1 * distances[:5][-1][0] for dist, _ in neighbours
        )
    assert num_within_tolerance >= 0.98 * len(actual)


def test_weight_trend_minimizes_huber_loss(spark, data_dir):
    series_sql = """
        SELECT athlete_id, list((local_date - DATE '2025-01-01') / 7), list(weight * 0.00220462e0)
        FROM weighings WHERE weight > 0 AND local_date IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT local_date) >= 5
    """
    points = {
        athlete_id: (np.array(x), np.array(y))
        for athlete_id, x, y in query(data_dir, series_sql)
    }
    trends = collect_rows(robust_weight_trend(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in trends], [(key, len(x)) for key, (x, _) in points.items()]
    )
    for athlete_id, _, intercept, slope, loss in trends:
        x, y = points[athlete_id]
        assert loss == pytest.approx(huber_loss(y - intercept - slope * x), rel=1e-9)
        assert loss == pytest.approx(minimize_huber_loss(x, y), rel=1e-8, abs=1e-6)


def find_best_split(miles: list[float]) -> tuple[int, ...]:
    @cache
    def solve_from(start: int) -> tuple[float, int, tuple[int, ...]]:
        candidates = []
        for stop in range(start + 1, len(miles) + 1):
            cost, num_phases, breakpoints = solve_from(stop)
            mean = fmean(miles[start:stop])
            cost += 200 + sum((value - mean) ** 2 for value in miles[start:stop])
            candidates.append((round(cost, 9), num_phases + 1, (stop, *breakpoints)))
        return min(candidates, default=(0.0, 0, ()))

    return solve_from(0)[2]


def test_mileage_phases_match_optimal_segmentation(spark, data_dir):
    expected = []
    for athlete_id, weekly_miles in get_weekly_miles(data_dir).items():
        first_week, last_week = min(weekly_miles), max(weekly_miles)
        weeks = [
            first_week + timedelta(n)
            for n in range(0, (last_week - first_week).days + 1, 7)
        ]
        miles = [weekly_miles.get(week, 0.0) for week in weeks]
        breakpoints = find_best_split(miles)
        for phase_no, (start, stop) in enumerate(
            zip((0, *breakpoints), breakpoints), start=1
        ):
            mean = fmean(miles[start:stop])
            expected.append((athlete_id, phase_no, weeks[start], weeks[stop - 1], mean))
    assert_same_rows(mileage_phases(spark, data_dir), expected)


def test_cost_ties_prefer_fewer_phases_then_earlier_breakpoints(spark, tmp_path):
    miles_by_athlete = {1: [10, 30], 2: [10, 25, 40]}
    runs = [
        make_activity(
            100 * athlete_id + day,
            f"2025-01-{day}",
            miles * 1609.34,
            1,
            athlete_id=athlete_id,
        )
        for athlete_id, weekly_miles in miles_by_athlete.items()
        for day, miles in zip((13, 20, 27), weekly_miles)
    ]
    phases_df = mileage_phases(spark, write_tables(tmp_path, activities=runs))
    assert_same_rows(
        phases_df.select("athlete_id", "mean_miles"), [(1, 20.0), (2, 10.0), (2, 32.5)]
    )
