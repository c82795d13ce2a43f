"""Linear regression that is robust to outliers, such as faulty GPS tracks."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
)

from stridebook.models.examples import add_prior_examples
from stridebook.operators.frames import skew_join
from stridebook.sinks.tables import materialize, write_table

_IRLS_ITERATIONS = 2
# Shrinkage strength: an athlete's own intercept gets 50% weight at this many training rows.
_PRIOR_WEIGHT_ROWS = 1


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor over ``features`` as a native expression Spark can compile."""
    coefficients = model.coefficients.toArray().tolist()
    terms = (get("features", i) * coef for i, coef in enumerate(coefficients))
    return sum(terms, lit(model.intercept))


def fit_robust(
    train_df: DataFrame, num_features: int, tolerance: float
) -> LinearRegressionModel:
    """Fit a Huber regression of ``label`` on ``features`` by iteratively reweighted least squares.

    Labels should be centred near 0, which is the initial prediction. Rows whose absolute residual
    exceeds ``tolerance`` are weighted in inverse proportion to it.
    """
    estimator = LinearRegression(
        weightCol="weight", solver="normal", regParam=tolerance / 100
    )
    prediction = lit(0.0)
    for _ in range(1 + _IRLS_ITERATIONS):
        clipped_residual = greatest(F.abs(col("label") - prediction), lit(tolerance))
        model = estimator.fit(
            add_prior_examples(
                train_df.withColumn("weight", tolerance / clipped_residual),
                num_features,
            )
        )
        prediction = linear_score(model)
    return model


@dataclass(frozen=True)
class PersonalModel:
    """A shared regression plus an intercept (``level``) for each athlete seen in training.

    The intercepts are kept in a DataFrame and joined, since there is one per athlete.
    """

    shared: LinearRegressionModel
    levels: DataFrame
    usual_level: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, tolerance: float
    ) -> "PersonalModel":
        """Fit the model on the ``athlete_id``, ``features`` and ``label`` columns.

        Labels are centred on each athlete's median, so that the regression captures
        within-athlete effects rather than differences between athletes.
        """
        with_medians = skew_join(
            train_df,
            _athlete_medians(train_df, col("label")),
            ["athlete_id"],
            spread_by="*",
        )
        centred = with_medians.select(
            "features", (col("label") - col("level")).alias("label")
        )
        shared_model = fit_robust(materialize(centred), num_features, tolerance)
        intercepts = _athlete_medians(
            train_df, col("label") - linear_score(shared_model)
        )
        return cls._with_levels(shared_model, materialize(intercepts))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Intercepts based on fewer rows shrink more towards the median."""
        athlete_weight = col("examples") / (col("examples") + _PRIOR_WEIGHT_ROWS)
        athlete_offset = coalesce(
            athlete_weight * (col("level") - self.usual_level), lit(0.0)
        )
        return (
            skew_join(df, self.levels, ["athlete_id"], "left", spread_by="*")
            .withColumn(
                "prediction",
                linear_score(self.shared) + self.usual_level + athlete_offset,
            )
            .drop("level", "examples")
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        self.shared.write().overwrite().save(f"{path}/shared")
        write_table(self.levels, f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonalModel":
        """Load a saved model from ``path``."""
        shared_model = LinearRegressionModel.load(f"{path}/shared")
        return cls._with_levels(shared_model, spark.read.parquet(f"{path}/levels"))

    @classmethod
    def _with_levels(
        cls, shared_model: LinearRegressionModel, intercepts: DataFrame
    ) -> "PersonalModel":
        (median_intercept,) = intercepts.agg(percentile_approx("level", 0.5)).first()
        return cls(shared_model, intercepts, median_intercept or 0.0)


def _athlete_medians(df: DataFrame, value: Column) -> DataFrame:
    return df.groupBy("athlete_id").agg(
        percentile_approx(value, 0.5).alias("level"),
        count("*").alias("examples"),
    )
