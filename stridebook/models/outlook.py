"""Weekly mileage forecasts and lapse risk predictions, made as of each Monday."""

import math
from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sign,
    sqrt,
    try_divide,
    when,
)

from stridebook.defaults import AS_OF
from stridebook.functions.clock import DAY_MS, week_start
from stridebook.functions.units import run_miles
from stridebook.functions.values import positive, sum_or_zero
from stridebook.models.evaluation import mean_absolute_error, report, report_errors
from stridebook.models.examples import build_feature_array, add_prior_examples
from stridebook.models.regression import fit_robust, linear_score
from stridebook.models.storing import save_model_and_predictions
from stridebook.operators import activities
from stridebook.operators.activities import ATHLETE_WEEK_KEY, MAX_RUN_SPEED
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

HISTORY_WEEKS = 8
# A runner is active if they ran in the last ACTIVE_WEEKS, and lapses after LAPSE_WEEKS with no run.
ACTIVE_WEEKS = 4
LAPSE_WEEKS = 2

# Speed (m/s) used in the history features to impute the distance of implausibly fast runs.
_EASY_RUN = 2.8
_TOLERANCE_MILES = 3.0


def build_weekly_snapshots(runs: DataFrame, cutoff_date: date) -> DataFrame:
    """Build features and labels for each athlete and Monday with a run in the prior four weeks.

    The features are ``miles_k`` and ``runs_k`` at a lag of k weeks, ``baseline_miles`` and
    ``days_idle``. The labels are ``actual_miles`` in the coming week and ``lapsed``.
    """
    miles = run_miles(greatest("distance", lit(0.0)))
    seconds = coalesce(
        *(positive(col(name)) for name in ("moving_time", "elapsed_time"))
    )
    exceeds_max_speed = (
        col("distance") > coalesce(seconds, lit(DAY_MS / 1000)) * MAX_RUN_SPEED
    )
    cleaned_miles = when(exceeds_max_speed, run_miles(seconds * _EASY_RUN)).otherwise(
        miles
    )
    weekly_totals = runs.groupBy("athlete_id", week_start("date").alias("week")).agg(
        count("*").alias("runs"),
        F.sum(miles).alias("miles"),
        F.sum(cleaned_miles).alias("sane_miles"),
        F.max("date").alias("last_run"),
    )
    weeks_back = col("weeks_back")

    def sum_at_lag(col_name: str, lag: int) -> Column:
        return sum_or_zero(when(weeks_back == lag, col(col_name)))

    lags = range(1, HISTORY_WEEKS + 1)
    week_offsets = sequence(lit(1 - LAPSE_WEEKS), lit(HISTORY_WEEKS))
    return (
        weekly_totals.repartition("athlete_id")
        .withColumn("weeks_back", explode(week_offsets))
        .groupBy("athlete_id", date_add("week", 7 * weeks_back).alias("week_start"))
        .agg(
            *(sum_at_lag("sane_miles", k).alias(f"miles_{k}") for k in lags),
            *(sum_at_lag("runs", k).alias(f"runs_{k}") for k in lags),
            F.max(when(weeks_back > 0, col("last_run"))).alias("last_run"),
            sum_at_lag("miles", 1).alias("baseline_miles"),
            sum_at_lag("miles", 0).alias("actual_miles"),
            (F.min(weeks_back) > 0).alias("lapsed"),
        )
        .withColumn("days_idle", datediff("week_start", "last_run"))
        .filter(
            (col("days_idle") <= 7 * ACTIVE_WEEKS) & (col("week_start") < cutoff_date)
        )
    )


def _trailing_sum(prefix: str, num_weeks: int) -> Column:
    return reduce(add, (col(f"{prefix}_{k}") for k in range(1, num_weeks + 1)))


def _active_weeks(num_weeks: int) -> Column:
    return reduce(add, (sign(f"runs_{k}") for k in range(1, num_weeks + 1)))


def _active_week_mean(prefix: str, num_weeks: int) -> Column:
    """Return the mean over the trailing weeks, excluding weeks without a run."""
    return try_divide(_trailing_sum(prefix, num_weeks), _active_weeks(num_weeks))


def weekly_mileage_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 3, 3),
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Forecast each active runner's miles for the coming week.

    Covers each Monday from ``train_before`` to ``as_of`` (exclusive), using only earlier runs. The
    baseline repeats the previous week.
    """
    output_dir = job_folder(spark, "weekly_mileage_forecast", output)
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)).filter(
        "distance > 0"
    )
    active_week_miles = _active_week_mean("miles", HISTORY_WEEKS)
    days_idle = col("days_idle")
    features = [
        *(col(f"miles_{k}") for k in range(1, ACTIVE_WEEKS + 1)),
        active_week_miles,
        _active_week_mean("miles", ACTIVE_WEEKS),
        *(when(days_idle > threshold, active_week_miles) for threshold in (4, 7, 14)),
    ]
    output_cols = [*ATHLETE_WEEK_KEY, "actual_miles", "baseline_miles"]
    trailing_mean = (_trailing_sum("miles", ACTIVE_WEEKS) / ACTIVE_WEEKS).alias("mean")
    snapshots = materialize(
        build_weekly_snapshots(runs, as_of).select(
            *output_cols, trailing_mean, build_feature_array(features)
        )
    )

    train_snapshots = snapshots.filter(
        col("week_start") <= train_before - timedelta(weeks=1)
    )
    train_df = train_snapshots.withColumn("label", col("actual_miles") - col("mean"))
    # Exclude infinite labels: they would get zero weight but still turn the fit's sums into NaN.
    model = fit_robust(
        train_df.filter(F.abs("label") < math.inf), len(features), _TOLERANCE_MILES
    )

    predicted_miles = greatest(col("mean") + linear_score(model), lit(0.0)).alias(
        "predicted_miles"
    )
    test_df = snapshots.filter(col("week_start") >= train_before)
    saved_predictions = save_model_and_predictions(
        output_dir,
        model.write().overwrite().save,
        test_df.select(*output_cols, predicted_miles),
    )
    report_errors(
        saved_predictions,
        output_dir,
        mean_absolute_error,
        actual="actual_miles",
        predicted="predicted_miles",
        baseline=col("baseline_miles"),
    )
    return saved_predictions


def lapse_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 2, 3),
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate the probability that a runner records no runs in the next two weeks.

    Covers each Monday from ``train_before`` to ``as_of`` (exclusive), and the athletes who ran in
    the two weeks before it. The evaluation metric is ROC AUC, with a random baseline of 0.5.
    """
    output_dir = job_folder(spark, "lapse_risk", output)
    runs = activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    days_idle = col("days_idle")
    runs_per_week = _active_week_mean("runs", HISTORY_WEEKS)
    recent_runs = _trailing_sum("runs", LAPSE_WEEKS)
    features = [
        days_idle,
        # Expected number of runs missed during the idle days, at the athlete's usual frequency.
        sqrt(days_idle * runs_per_week / 7),
        log(runs_per_week),
        log1p("runs_1"),
        log1p("runs_2"),
        _active_weeks(HISTORY_WEEKS),
    ]
    snapshots = materialize(
        build_weekly_snapshots(runs, as_of)
        .filter(recent_runs > 0)
        .select(
            *ATHLETE_WEEK_KEY,
            recent_runs.alias("recent_runs"),
            "lapsed",
            build_feature_array(features),
        )
    )

    # Avoid label leakage: train only on snapshots whose two-week window ends before the cutoff.
    train_snapshots = snapshots.filter(
        col("week_start") <= train_before - timedelta(weeks=LAPSE_WEEKS)
    )
    train_df = train_snapshots.withColumns(
        {"label": col("lapsed").cast("double"), "weight": lit(1.0)}
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        add_prior_examples(train_df, len(features), labels=(0.0, 1.0))
    )

    risk = (1 / (1 + exp(-linear_score(model)))).alias("risk")
    test_df = snapshots.filter(col("week_start") >= train_before)
    predictions = test_df.select(*ATHLETE_WEEK_KEY, "recent_runs", "lapsed", risk)
    saved_predictions = save_model_and_predictions(
        output_dir, model.write().overwrite().save, predictions
    )
    eval_df = saved_predictions.withColumn("label", col("lapsed").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    report(
        saved_predictions.agg(count("*"), lit(auc), lit(0.5)),
        output_dir,
        "area_under_roc",
    )
    return saved_predictions
