"""Classify an activity's type from its measurements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, mode

from stridebook.functions.clock import to_midnight
from stridebook.functions.values import clamp, positive
from stridebook.models.evaluation import error_rate, report_errors
from stridebook.models.examples import (
    build_feature_array,
    vectorize_features,
    order_deterministically,
)
from stridebook.models.forest import fit_forest, predicted_class
from stridebook.models.storing import save_model_and_predictions
from stridebook.operators import activities
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

# Types defined by the activity service. Model labels are indices into this list.
KNOWN_TYPES = [
    "Run",
    "Ride",
    "Walk",
    "Hike",
    "Swim",
    "VirtualRun",
    "WeightTraining",
    "Yoga",
]


def _features() -> list[Column]:
    distance = col("distance")
    moving_time = positive(col("moving_time"))
    elapsed_time = positive(col("elapsed_time"))
    elevation_gain = col("total_elevation_gain")
    features = [
        distance,
        coalesce(moving_time, elapsed_time),
        distance / coalesce(moving_time, elapsed_time),
        moving_time / elapsed_time,
        elevation_gain,
        elevation_gain / positive(distance),
        col("average_heartrate"),
    ]
    return [clamp(feature, 0, 1e9) for feature in features]


def activity_type_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 3, 1),
    max_examples: int = 1_000_000,
    output: str | None = None,
) -> DataFrame:
    """Predict activity types from measurements to find runs that the type filter misses.

    Trains a random forest on up to roughly ``max_examples`` activities before ``train_before``,
    then predicts all later activities and those with a null or unknown type. The baseline always
    predicts the majority class.
    """
    output_dir = job_folder(spark, "activity_type_classifier", output)
    features = _features()
    output_cols = ["athlete_id", "activity_id", "type"]
    is_known = col("type").isin(KNOWN_TYPES).eqNullSafe(True)
    is_training = is_known & (col("start_date_local") < to_midnight(train_before))
    # Fill missing measurements with -1, below all valid values, so a tree can split them off.
    features_df = materialize(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir))
        .filter("start_date_local IS NOT NULL")
        .select(
            *output_cols,
            is_training.alias("is_training"),
            build_feature_array(features, missing=-1.0),
        )
    )
    train_df = features_df.filter("is_training")
    sampled_df = order_deterministically(train_df, "activity_id", max_examples)
    model = fit_forest(sampled_df, len(features), "type", KNOWN_TYPES)

    predicted_type = predicted_class(KNOWN_TYPES).alias("predicted_type")
    scored_df = model.transform(
        vectorize_features(features_df.filter("NOT is_training"))
    )
    predictions_df = save_model_and_predictions(
        output_dir,
        model.write().overwrite().save,
        scored_df.select(*output_cols, predicted_type),
    )
    (majority_class,) = train_df.agg(mode("type")).first()
    report_errors(
        predictions_df.filter(is_known),
        output_dir,
        error_rate,
        actual="type",
        predicted="predicted_type",
        baseline=lit(majority_class),
    )
    return predictions_df
