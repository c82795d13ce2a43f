"""Evaluate predictions on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from stridebook.sinks.tables import write_table

logger = logging.getLogger(__name__)


def median_relative_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the approximate median absolute relative error."""
    return percentile_approx(F.abs(predicted / actual - 1), 0.5)


def mean_absolute_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(predicted - actual))


def error_rate(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for the misclassification rate."""
    return avg((predicted != actual).cast("double"))


def report_errors(
    test_df: DataFrame,
    output_dir: str,
    metric,
    *,
    actual: str,
    predicted: str,
    baseline: Column,
) -> None:
    """Report a metric for the model and baseline over rows with a non-null actual value."""
    scores = (
        metric(prediction, col(actual)) for prediction in (col(predicted), baseline)
    )
    report(test_df.agg(count(actual), *scores), output_dir, metric.__name__)


def report(scores_df: DataFrame, output_dir: str, metric: str) -> None:
    """Write the row count, model score and baseline score to ``evaluation`` and log them."""
    report_df = scores_df.toDF("rows", "model", "baseline").select(
        lit(metric).alias("metric"), "*"
    )
    saved_df = write_table(report_df, f"{output_dir}/evaluation")
    if logger.isEnabledFor(logging.INFO):
        logger.info("held-out %s on %d rows: model %s, baseline %s", *saved_df.first())
