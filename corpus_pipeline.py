"""Preprocess raw documents into packed training sequences.

spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stridebook.llm import stages
from stridebook.session import get_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_copies),
    ("repeated_passages", stages.cut_repeats),
    ("decontamination", stages.cut_benchmark),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed segments."""
    return stages.run_stages(spark, data_dir, STAGES, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a folder for each stage's table; give it again to resume"
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir, output=options.output)
