"""Models that predict run durations and race finishing times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    percentile_approx,
)

from stridebook.functions.units import RACE_METRES
from stridebook.functions.values import clamp, positive
from stridebook.models.evaluation import median_relative_error, report_errors
from stridebook.models.examples import build_feature_array, log_ratio
from stridebook.models.regression import PersonalModel, fit_robust, linear_score
from stridebook.models.storing import save_model_and_predictions
from stridebook.operators import activities
from stridebook.operators.activities import WORKOUT_TYPES
from stridebook.operators.frames import skew_join
from stridebook.operators.quantiles import expanding_median
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

FORECAST_DAYS = 7
MIN_HISTORY_RUNS = 5

# Prior pace in seconds per metre (six minutes per kilometre).
_DEFAULT_PACE = 0.36
# Pace is modelled on a log scale, so this is a relative error of about 5%.
_TOLERANCE = 0.05
_RUN_COLUMNS = ["athlete_id", "activity_id", "date", "distance"]


def _pace() -> Column:
    return col("actual_seconds") / col("distance")


def _log_distance() -> Column:
    """Return the log ratio of the distance to 10 km, after clamping the distance to 1-50 km."""
    return log(clamp(col("distance"), 1_000, 50_000) / RACE_METRES["10k"])


def _run_features(train_before: date) -> list[Column]:
    gradient = clamp(col("total_elevation_gain") / col("distance"), 0, 0.1)
    years_since_cutoff = clamp(datediff("date", lit(train_before)) / 365, -1, 0.25)
    type_flags = [col("workout_type") == code for code in WORKOUT_TYPES.values()]
    type_missing = isnull("workout_type").cast("int")
    return [
        _log_distance(),
        gradient,
        gradient.isNull(),
        years_since_cutoff,
        *type_flags,
        type_missing,
        type_missing * _log_distance(),
    ]


def run_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Model a run's moving time, to impute missing values and identify unusually fast or slow runs.

    Pace is a per-athlete intercept, adjusted for distance, gradient, workout type and date. Scores
    runs from ``train_before`` onwards and those without a time. The baseline uses the global
    median pace.
    """
    output_dir = job_folder(spark, "run_time_model", output)
    features = _run_features(train_before)
    runs = materialize(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
        .filter("distance > 0")
        .withColumn("actual_seconds", positive(col("moving_time")))
        .select(*_RUN_COLUMNS, "actual_seconds", build_feature_array(features))
    )
    is_training = (col("date") < train_before) & isnotnull("actual_seconds")
    train_df = runs.filter(is_training).withColumn(
        "label", log_ratio(_pace(), _DEFAULT_PACE)
    )
    model = PersonalModel.fit(train_df, len(features), _TOLERANCE)

    predicted_seconds = col("distance") * _DEFAULT_PACE * exp("prediction")
    predictions = model.predict(runs.filter(~is_training)).select(
        *_RUN_COLUMNS, "actual_seconds", predicted_seconds.alias("predicted_seconds")
    )
    saved_predictions = save_model_and_predictions(output_dir, model.save, predictions)
    (median_pace,) = train_df.agg(percentile_approx(_pace(), 0.5)).first()
    _report_time_errors(saved_predictions, output_dir, col("distance") * median_pace)
    return saved_predictions


def races_with_history(runs: DataFrame) -> DataFrame:
    """Return races with a baseline time from the athlete's historical median pace.

    The history covers runs at least a week before the race; races with too few are dropped.
    """
    races = runs.filter("is_race").withColumn("cutoff", date_sub("date", FORECAST_DAYS))
    join_keys = ["athlete_id", "cutoff"]
    history = expanding_median(
        runs, ["athlete_id"], "date", _pace(), races[join_keys].distinct()
    )
    history = history.filter(col("size") >= MIN_HISTORY_RUNS)
    return skew_join(races, history, join_keys, spread_by="activity_id").select(
        *_RUN_COLUMNS,
        col("size").alias("history_runs"),
        "actual_seconds",
        (col("distance") * col("median")).alias("baseline_seconds"),
    )


def race_time_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 2, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict a race's finishing time a week ahead, from 5 km to the marathon.

    Learns from earlier races how much faster than their median training pace athletes race at
    each distance. That training pace is the baseline.
    """
    output_dir = job_folder(spark, "race_time_forecast", output)
    runs = materialize(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
        .filter(activities.is_timed())
        .withColumns(
            {"actual_seconds": col("moving_time"), "is_race": activities.is_race()}
        )
        .select(*_RUN_COLUMNS, "actual_seconds", "is_race")
    )
    races = materialize(races_with_history(runs))
    examples = races.select(
        "*",
        build_feature_array([_log_distance()]),
        log_ratio(col("actual_seconds"), col("baseline_seconds")).alias("label"),
    )
    model = fit_robust(examples.filter(col("date") < train_before), 1, _TOLERANCE)

    predicted_seconds = col("baseline_seconds") * exp(clamp(linear_score(model), -1, 1))
    test_df = examples.filter(col("date") >= train_before)
    predictions = test_df.select(
        *races.columns, predicted_seconds.alias("predicted_seconds")
    )
    saved_predictions = save_model_and_predictions(
        output_dir, model.write().overwrite().save, predictions
    )
    _report_time_errors(saved_predictions, output_dir, col("baseline_seconds"))
    return saved_predictions


def _report_time_errors(
    predictions: DataFrame, output_dir: str, baseline: Column
) -> None:
    report_errors(
        predictions,
        output_dir,
        median_relative_error,
        actual="actual_seconds",
        predicted="predicted_seconds",
        baseline=baseline,
    )
