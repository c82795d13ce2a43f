"""Tests that jobs match their SQL equivalents on realistic, edge-case and empty datasets."""

from datetime import timedelta
from random import Random

import pyarrow as pa
import pytest

from stridebook.equivalents import load_sql_equivalents
from stridebook.plans.quality.corrected import corrected_training_log
from stridebook.plans.quality.duplicates import duplicate_activity_groups
from tests.support.compare import assert_matches_sql, connect
from tests.support.tables import make_activity, at, write_tables

EQUIVALENTS = load_sql_equivalents()


def test_corrected_log_matches_standard_log_on_corrected_tables(
    spark, data_dir, tmp_path
):
    correction_queries = {
        "weight_record_table": f"""
            FROM weight_record_table ANTI JOIN ({EQUIVALENTS["weight_outliers"]})
            USING (athlete_id, row_id) WHERE weight IS NULL OR weight::VARCHAR = 'nan' OR weight > 0
        """,
        "distance_record_table": f"""
            SELECT athlete_id, resolved_distance AS distance,
                   epoch_ms(local_date::TIMESTAMP) AS local_date_time_start_time
            FROM ({EQUIVALENTS["overlap_resolved_distance"]})
            UNION ALL
            SELECT athlete_id, distance, local_date_time_start_time
            FROM ({EQUIVALENTS["distance_record_dedupe"]})
            WHERE (start_time < end_time AND distance >= 0) IS NOT TRUE
        """,
        "activities": f"""
            FROM activities ANTI JOIN (
                FROM ({EQUIVALENTS["duplicate_activity_groups"]})
                SEMI JOIN ({EQUIVALENTS["runs_only"]}) USING (activity_id)
                QUALIFY activity_id > min(activity_id) OVER (PARTITION BY group_id)
            ) USING (activity_id)
        """,
    }
    corrected_tables = {
        name: pa.table(connect(data_dir).sql(sql))
        for name, sql in correction_queries.items()
    }
    corrected_dir = write_tables(
        tmp_path,
        **{name: table.to_pylist() for name, table in corrected_tables.items()},
    )
    log_df = corrected_training_log(spark, data_dir)
    assert_matches_sql(log_df, corrected_dir, EQUIVALENTS["stream_training_log"])


def test_dense_near_duplicates_are_grouped_into_connected_components(spark, tmp_path):
    rng, uploads = Random(3), []
    for _ in range(70):
        start = at("2025-01-01") + timedelta(seconds=rng.randrange(0, 1200, 20))
        metres = rng.uniform(3000, 12_000)
        for _ in range(rng.randrange(1, 9)):
            uploads.append((start, metres * rng.uniform(1, 1.06)))
    rng.shuffle(uploads)
    rows = [
        make_activity(activity_id, *upload, 1500)
        for activity_id, upload in enumerate(uploads)
    ]
    data_dir = write_tables(tmp_path, activities=rows)
    groups_df = duplicate_activity_groups(spark, data_dir)
    assert_matches_sql(groups_df, data_dir, EQUIVALENTS["duplicate_activity_groups"])
