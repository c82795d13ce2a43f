"""A small random forest classifier for string class labels."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from stridebook.models.examples import add_prior_examples


def fit_forest(
    df: DataFrame, num_features: int, class_column: str, classes: Sequence[str]
) -> RandomForestClassificationModel:
    """Fit a random forest to predict ``class_column`` (one of ``classes``) from ``features``."""
    label = array_position(lit(list(classes)), col(class_column)) - 1.0
    train_df = add_prior_examples(
        df.withColumns({"label": label, "weight": lit(1.0)}), num_features
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    classifier = RandomForestClassifier(
        numTrees=12,
        maxDepth=8,
        maxBins=64,
        featureSubsetStrategy="0.7",
        weightCol="weight",
        seed=1,
    )
    return classifier.fit(train_df.withMetadata("label", label_metadata))


def predicted_class(classes: Sequence[str]) -> Column:
    """Map the forest's ``prediction`` index to its class name."""
    return get(lit(list(classes)), col("prediction").cast("int"))
