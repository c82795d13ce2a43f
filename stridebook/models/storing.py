"""Save trained models and their predictions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stridebook.session import run_concurrently
from stridebook.sinks.tables import write_table


def save_model_and_predictions(
    output_dir: str, save_model: Callable[[str], None], predictions: DataFrame
) -> DataFrame:
    """Overwrite ``model`` and ``predictions`` concurrently and return the saved predictions."""
    write_tasks = [
        partial(write_table, predictions, f"{output_dir}/predictions"),
        partial(save_model, f"{output_dir}/model"),
    ]
    saved_predictions, _ = run_concurrently(predictions.sparkSession, write_tasks)
    return saved_predictions
