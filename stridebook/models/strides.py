"""Estimate daily distance from step counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, log, percentile_approx

from stridebook.functions.values import clamp, positive
from stridebook.models.evaluation import median_relative_error, report_errors
from stridebook.models.examples import build_feature_array, log_ratio
from stridebook.models.regression import PersonalModel
from stridebook.models.storing import save_model_and_predictions
from stridebook.operators import activities
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.plans.log.health import step_days
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES, SPANS, STEPS

# Prior stride length in metres per step.
_DEFAULT_STRIDE = 0.75
# Stride length is modelled on a log scale, so this is a relative error of about 5%.
_TOLERANCE = 0.05


def _features() -> list[Column]:
    """Build the features. Running lengthens the stride, so run distance per step matters most."""
    run_metres_per_step = col("run_metres") / col("steps")
    return [
        clamp(run_metres_per_step, 0, 1.2),
        run_metres_per_step.isNotNull(),
        log(clamp(col("steps"), 500, 50_000) / 8_000),
    ]


def distance_from_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Model daily distance from steps and runs, to impute it on days with steps but no distance.

    Scores days from ``train_before`` onwards and those without a distance. The baseline uses the
    global median stride length.
    """
    output_dir = job_folder(spark, "distance_from_steps", output)
    daily_run_totals = (
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
        .filter("distance > 0")
        .groupBy("athlete_id", col("date").alias("local_date"))
        .agg(F.sum("distance").alias("run_metres"))
    )
    features = _features()
    output_cols = [*HEALTH_DAY_KEY, "steps", "actual_metres"]
    daily_df = materialize(
        step_days(STEPS.read(spark, data_dir), SPANS.read(spark, data_dir))
        .filter("steps > 0")
        .join(daily_run_totals, HEALTH_DAY_KEY, "left")
        .withColumn("actual_metres", positive(col("distance")))
        .select(*output_cols, build_feature_array(features))
    )
    stride = col("actual_metres") / col("steps")
    is_training = (col("local_date") < train_before) & isnotnull("actual_metres")
    train_df = daily_df.filter(is_training).withColumn(
        "label", log_ratio(stride, _DEFAULT_STRIDE)
    )
    model = PersonalModel.fit(train_df, len(features), _TOLERANCE)

    predicted_metres = (col("steps") * _DEFAULT_STRIDE * exp("prediction")).alias(
        "predicted_metres"
    )
    predictions = model.predict(daily_df.filter(~is_training)).select(
        *output_cols, predicted_metres
    )
    saved_predictions = save_model_and_predictions(output_dir, model.save, predictions)
    (median_stride,) = train_df.agg(percentile_approx(stride, 0.5)).first()
    report_errors(
        saved_predictions,
        output_dir,
        median_relative_error,
        actual="actual_metres",
        predicted="predicted_metres",
        baseline=col("steps") * median_stride,
    )
    return saved_predictions
