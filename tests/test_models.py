"""Test models for row coverage, accuracy on held-out data and absence of data leakage."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql.functions import col, when

from stridebook.models.activity_types import KNOWN_TYPES, activity_type_classifier
from stridebook.models.anomalies import span_anomaly_scores
from stridebook.models.examples import build_feature_array
from stridebook.models.outlook import lapse_risk, weekly_mileage_forecast
from stridebook.models.regression import PersonalModel
from stridebook.models.run_times import race_time_forecast, run_time_model
from stridebook.models.segments import HABIT_FEATURES, athlete_segments
from stridebook.models.strides import distance_from_steps
from stridebook.sources.tables import ACTIVITIES, SPANS, STEPS
from tests.support.compare import assert_same_rows, query, collect_rows
from tests.support.tables import (
    make_activity,
    at,
    read_input_rows,
    ms,
    read_rows,
    make_distance_record,
    write_tables,
)

MONDAYS_SQL = """
    (SELECT DISTINCT athlete_id,
            unnest(generate_series(DATE '{}', DATE '2025-03-24', INTERVAL 7 DAYS))::DATE AS monday
     FROM runs)
"""

# Per job: reference SQL for every column except the last (the prediction), and its validator.
PARTIAL_SQL_EQUIVALENTS = {
    "run_time_model": (
        """
        SELECT athlete_id, activity_id, date, distance, if(is_timed, moving_time, NULL)
        FROM runs WHERE distance > 0 AND (date >= DATE '2025-03-01' OR is_timed IS NOT TRUE)
        """,
        lambda seconds: 0 < seconds < math.inf,
    ),
    "race_time_forecast": (
        """
        SELECT athlete_id, race.activity_id, race.date, race.distance, count(*), race.moving_time,
               any_value(race.distance) * median(past.moving_time / past.distance)
        FROM runs race JOIN runs past USING (athlete_id)
        WHERE race.is_timed AND past.is_timed AND race.workout_type = 1
          AND race.date >= DATE '2025-02-01' AND past.date <= race.date - 7
        GROUP BY ALL HAVING count(*) >= 5
        """,
        lambda seconds: 0 < seconds < math.inf,
    ),
    "distance_from_steps": (
        """
        SELECT athlete_id, local_date, sum(step_count), if(distance > 0, distance, NULL) AS metres
        FROM step_spans LEFT JOIN distance_days USING (athlete_id, local_date)
        WHERE local_date >= DATE '2025-03-01' OR (local_date IS NOT NULL AND metres IS NULL)
        GROUP BY ALL HAVING sum(step_count) > 0
        """,
        lambda metres: 0 < metres < math.inf,
    ),
    "weekly_mileage_forecast": (
        f"""
        SELECT athlete_id, monday, sum(if(week_start = monday, distance_miles, 0)),
               sum(if(week_start = monday - 7, distance_miles, 0))
        FROM {MONDAYS_SQL.format("2025-03-03")} JOIN runs USING (athlete_id) WHERE distance > 0
        GROUP BY ALL HAVING bool_or(monday - date BETWEEN 1 AND 28)
        """,
        lambda miles: 0 <= miles < math.inf,
    ),
    "lapse_risk": (
        f"""
        SELECT athlete_id, monday, count(*) FILTER (monday - date BETWEEN 1 AND 14) AS recent,
               NOT bool_or(date - monday BETWEEN 0 AND 13)
        FROM {MONDAYS_SQL.format("2025-02-03")} JOIN runs USING (athlete_id)
        GROUP BY ALL HAVING recent > 0
        """,
        lambda risk: 0 <= risk <= 1,
    ),
    "activity_type_classifier": (
        f"""
        SELECT athlete_id, activity_id, type FROM current_activities
        WHERE start_date_local IS NOT NULL
          AND (start_date_local < DATE '2025-03-01' AND type IN {tuple(KNOWN_TYPES)}) IS NOT TRUE
        """,
        lambda activity_type: activity_type in KNOWN_TYPES,
    ),
    "athlete_segments": (
        """
        SELECT athlete_id, count(*) / count(DISTINCT week_start), median(distance_miles),
               median(minutes_per_mile)
        FROM runs WHERE is_timed GROUP BY ALL
        """,
        lambda segment: segment in range(4),
    ),
}


@pytest.mark.parametrize("name", PARTIAL_SQL_EQUIVALENTS)
def test_every_row_gets_a_valid_prediction(job_results, name):
    (data_dir, results), (sql, is_valid) = job_results, PARTIAL_SQL_EQUIVALENTS[name]
    rows = collect_rows(results[name].result())
    assert_same_rows([row[:-1] for row in rows], query(data_dir, sql))
    assert all(is_valid(row[-1]) for row in rows)


@pytest.mark.parametrize(
    ("job", "share"),
    [(run_time_model, 0.6), (race_time_forecast, 0.6), (distance_from_steps, 0.95)],
)
def test_relative_error_beats_the_baseline(spark, large_season, tmp_path, job, share):
    result_pdf = job(spark, large_season, output=str(tmp_path)).toPandas().dropna()
    actual, predicted = (
        result_pdf.filter(like=name).squeeze() for name in ("actual", "predicted")
    )
    (metrics,) = read_rows(tmp_path / "evaluation")
    assert metrics["model"] == pytest.approx(
        (predicted / actual - 1).abs().median(), rel=0.02
    )
    assert metrics["model"] <= share * metrics["baseline"]
    assert metrics["rows"] == len(result_pdf)


def test_weekly_forecast_beats_previous_week_baseline(spark, large_season, tmp_path):
    forecast_pdf = weekly_mileage_forecast(
        spark, large_season, output=str(tmp_path)
    ).toPandas()
    predictions_pdf = forecast_pdf[["predicted_miles", "baseline_miles"]]
    mae = predictions_pdf.sub(forecast_pdf.actual_miles, axis=0).abs().mean()
    (metrics,) = read_rows(tmp_path / "evaluation")
    assert [metrics["model"], metrics["baseline"]] == pytest.approx(mae.tolist())
    assert mae.predicted_miles <= 0.95 * mae.baseline_miles


def test_lapse_risk_meets_auc_threshold(spark, large_season, tmp_path):
    risk_pdf = lapse_risk(spark, large_season, output=str(tmp_path)).toPandas()
    lapsed_risks, active_risks = (
        risk_pdf.risk[risk_pdf.lapsed == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(lapsed_risks[:, None] - active_risks).mean() + 1) / 2
    assert auc >= 0.75
    assert read_rows(tmp_path / "evaluation")[0]["model"] == pytest.approx(
        auc, abs=0.005
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_classifier_halves_baseline_error_rate(spark, large_season, tmp_path):
    result_pdf = activity_type_classifier(
        spark, large_season, output=str(tmp_path)
    ).toPandas()
    labelled_pdf = result_pdf[result_pdf.type.isin(KNOWN_TYPES)]
    error_rates = [
        (labelled_pdf.type != labelled_pdf.predicted_type).mean(),
        (labelled_pdf.type != "Run").mean(),
    ]
    (metrics,) = read_rows(tmp_path / "evaluation")
    assert [metrics["model"], metrics["baseline"]] == pytest.approx(error_rates)
    assert error_rates[0] <= error_rates[1] / 2
    assert RandomForestClassificationModel.load(str(tmp_path / "model")).numClasses == 8


def test_segment_clustering_converges(spark, large_season, tmp_path):
    athletes_pdf = athlete_segments(
        spark, large_season, output=str(tmp_path)
    ).toPandas()
    z_scores = (
        athletes_pdf[HABIT_FEATURES] - athletes_pdf[HABIT_FEATURES].mean()
    ) / athletes_pdf[HABIT_FEATURES].std()
    centroids = z_scores.groupby(athletes_pdf.segment).mean()
    sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == athletes_pdf.segment).mean() >= 0.98
    assert (
        sq_distances[athletes_pdf.index, athletes_pdf.segment].sum()
        <= 0.7 * (z_scores**2).sum().sum()
    )
    for centroid in read_rows(tmp_path / "centres"):
        members_pdf = athletes_pdf[athletes_pdf.segment == centroid["segment"]]
        assert centroid["median_pace"] == pytest.approx(
            members_pdf.median_pace.mean(), rel=0.01
        )


def test_identical_runners_share_one_segment(spark, tmp_path):
    runs = [
        make_activity(n, "2025-01-01", 5000.1, 1500, athlete_id=n) for n in range(7)
    ]
    segments_df = athlete_segments(spark, write_tables(tmp_path, activities=runs))
    assert_same_rows(segments_df.select("segment"), [(0,)] * 7)


@pytest.mark.parametrize(
    ("job", "cutoff", "blind_rows"),
    [
        (run_time_model, "2025-03-01", "true"),
        (distance_from_steps, "2025-03-01", "true"),
        (race_time_forecast, "2025-02-01", "date < '2025-02-08'"),
        (weekly_mileage_forecast, "2025-03-03", "week_start = '2025-03-03'"),
        (lapse_risk, "2025-02-03", "week_start = '2025-02-03'"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, season, tmp_path, job, cutoff, blind_rows
):
    overrides = (
        {"type": "Ride"} if "week_start" in blind_rows else {"moving_time": 99_999}
    )
    altered_dir = write_tables(
        tmp_path,
        activities=[
            row | overrides if (ms(row["start_date_local"]) or 0) >= ms(cutoff) else row
            for row in read_input_rows(season, ACTIVITIES)
        ],
        distance_record_table=[
            (
                row | {"distance": 1.0}
                if (row[SPANS.local_time] or 0) >= ms(cutoff)
                else row
            )
            for row in read_input_rows(season, SPANS)
        ],
        steps_record_table=read_input_rows(season, STEPS),
    )
    before, after = (
        {
            row[:2]: row[-1]
            for row in collect_rows(job(spark, data_dir).where(blind_rows))
        }
        for data_dir in (season, altered_dir)
    )
    assert before and after == pytest.approx(before, rel=1e-6)


def test_personal_model_is_robust_to_outliers_after_reload(spark, tmp_path):
    athlete_id = col("id") % 3
    x = col("id") % 10 / 10
    y_true = athlete_id + 0.5 * x
    train_df = spark.range(3000).select(
        athlete_id.alias("athlete_id"),
        build_feature_array([x]),
        y_true.alias("truth"),
        when(col("id") % 70 == 9, 9.0).otherwise(y_true).alias("label"),
    )
    PersonalModel.fit(train_df, 1, tolerance=0.05).save(str(tmp_path))
    predictions_df = PersonalModel.load(spark, str(tmp_path)).predict(train_df)
    assert predictions_df.where("abs(prediction - truth) > 0.02").isEmpty()


def test_anomaly_verdicts(spark, tmp_path):
    walks = [
        make_distance_record(n, at("2025-01-01") + timedelta(hours=n), 1400.0 + 5 * n)
        for n in range(60)
    ]
    cases = [
        (make_distance_record(100, "2025-02-01 08:00", 3600.0), "usual"),
        (make_distance_record(101, "2025-02-02 08:00", 25_000.0), "vehicle"),
        (make_distance_record(102, "2025-02-03 08:00", 10_000.0), "logged_activity"),
        (make_distance_record(103, "2025-02-04 08:00", 7000.0), "unusual"),
        (make_distance_record(104, "2025-02-05 08:00", 7000.0), "vehicle"),
        (make_distance_record(105, "2025-02-06 08:00", 400_000.0), "sensor_fault"),
        (make_distance_record(106, "2025-02-07 08:00", -1.0), "sensor_fault"),
        (
            make_distance_record(107, "2025-02-08 08:00", 50.0, minutes=0),
            "sensor_fault",
        ),
        (make_distance_record(108, "2025-02-09 08:00", float("nan")), "unscored"),
        (make_distance_record(109, None, 50.0, athlete_id=2), "unscored"),
    ]
    data_dir = write_tables(
        tmp_path,
        distance_record_table=[*walks, *(row for row, _ in cases)],
        steps_record_table=[
            make_distance_record(1, "2025-02-05 06:00", None, step_count=300)
        ],
        activities=[make_activity(1, "2025-02-03 07:45", 30_000.0, 3600, "Ride")],
    )
    expected = [
        (row["row_id"], verdict)
        for row, verdict in cases + [(w, "usual") for w in walks]
    ]
    assert_same_rows(
        span_anomaly_scores(spark, data_dir).select("row_id", "verdict"), expected
    )


def test_detects_vehicle_trips_injected_into_season_data(spark, season, tmp_path):
    spans = read_input_rows(season, SPANS)
    athlete_ids = {row["athlete_id"] for row in spans}
    trips = [
        make_distance_record(-1, "2025-01-15 12:00", 18_000.0, athlete_id=athlete_id)
        for athlete_id in athlete_ids
    ]
    scored_df = span_anomaly_scores(
        spark, write_tables(tmp_path, distance_record_table=spans + trips)
    )
    is_vehicle = scored_df.toPandas().set_index("row_id").verdict == "vehicle"
    assert is_vehicle[-1].mean() >= 0.95
    assert is_vehicle.drop(-1).mean() <= 0.01


@pytest.mark.parametrize("share", [0.01, 0.15, 0.3])
def test_detects_vehicle_trips_across_contamination_rates(
    spark, season, tmp_path, share
):
    rng, spans = Random(1), read_input_rows(season, SPANS)
    is_slow = "distance * 1000 <= 6 * (end_time - start_time)"
    on_foot_keys = set(
        query(season, f"SELECT athlete_id, row_id FROM spans WHERE {is_slow}")
    )
    spans = [row for row in spans if (row["athlete_id"], row["row_id"]) in on_foot_keys]
    # Each trip lasts 20 minutes at about 25 to 110 km/h.
    trips = [
        make_distance_record(
            -n,
            "2025-01-15 02:00",
            rng.uniform(8500, 36_000),
            athlete_id=row["athlete_id"],
        )
        for n, row in enumerate(
            rng.sample(spans, int(len(spans) * share / (1 - share))), 1
        )
    ]
    data_dir = write_tables(tmp_path, distance_record_table=spans + trips)
    scored_pdf = span_anomaly_scores(spark, data_dir).toPandas()
    is_trip = scored_pdf.row_id < 0
    is_vehicle = scored_pdf.verdict == "vehicle"
    assert is_vehicle[is_trip].mean() >= 0.99 and is_trip[is_vehicle].mean() >= 0.99
    assert scored_pdf.score[is_trip].quantile(0.01) > scored_pdf.score[
        ~is_trip
    ].quantile(0.99)


def test_every_span_is_classified_exactly_once(spark, data_dir):
    classified_df = span_anomaly_scores(spark, data_dir).where("verdict IS NOT NULL")
    expected = query(data_dir, "SELECT athlete_id, row_id FROM spans")
    assert_same_rows(classified_df.select("athlete_id", "row_id"), expected)
