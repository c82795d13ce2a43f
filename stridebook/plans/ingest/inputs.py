"""Extract raw uploads into the tables read by the log and analysis jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
    xxhash64,
)

from stridebook.defaults import EXPORT_NAME
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.operators.ranking import top_n_per_group
from stridebook.session import run_concurrently
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table, write_tables
from stridebook.sources import exports, pages
from stridebook.sources.drive import current_exports, current_pages
from stridebook.sources.tables import ACTIVITIES, RECORD_TABLES, Table


def fetched_activities(parsed: DataFrame) -> DataFrame:
    """Deduplicate to one row per athlete, activity and fetch, keeping the last occurrence.

    The activities table assumes that an id identifies one workout. If several athletes share an
    id, only the lowest ``athlete_id`` keeps it. The others get a deterministic negative surrogate
    id, and ``listed_id`` preserves the original id from the API.
    """
    latest_first = [desc("page_id"), desc("place")]
    deduped = top_n_per_group(
        pages.activity_observations(parsed),
        [*pages.OBSERVATION_KEY, "fetched_at"],
        latest_first,
    )
    owners = (
        pages.activity_observations(parsed)
        .groupBy("activity_id")
        .agg(
            F.min("athlete_id").alias("first_owner"),
            F.max("athlete_id").alias("last_owner"),
        )
    )
    id_collisions = owners.filter("first_owner != last_owner")
    surrogate_id = xxhash64(*pages.OBSERVATION_KEY).bitwiseOR(-(2**63))
    remapped_id = when(col("athlete_id") != col("first_owner"), surrogate_id)
    return skew_join(deduped, id_collisions, ["activity_id"], "left").withColumns(
        {
            "listed_id": col("activity_id"),
            "activity_id": coalesce(remapped_id, "activity_id"),
        }
    )


def unpack_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    file_name: str = EXPORT_NAME,
    output: str | None = None,
) -> DataFrame:
    """Load exports and API responses into the three health record tables and the activities table.

    The tables are written to ``tables``, which other jobs can use as their data directory. Invalid
    inputs go to ``export_quarantine`` and ``page_quarantine``. ``renumbered`` lists the activities
    assigned a surrogate id because of an id collision with another athlete. Returns the row and
    athlete counts for each table.
    """
    output_dir = job_folder(spark, "unpack_inputs", output)
    fields = pages.ACTIVITY_FIELDS | pages.DETAIL_FIELDS
    records = exports.scan_all_records(
        current_exports(spark, data_dir, landing, file_name)
    )
    parse = partial(pages.parse_pages, current_pages(spark, data_dir, landing), fields)
    scan, parsed = run_concurrently(spark, [partial(materialize, records), parse])
    fetched = fetched_activities(parsed)
    renumbered = fetched.filter("activity_id != listed_id")[
        [*pages.OBSERVATION_KEY, "listed_id"]
    ]
    write_tables(
        output_dir,
        export_quarantine=exports.unreadable_files(scan),
        page_quarantine=pages.rejected_records(parsed),
        renumbered=renumbered.distinct(),
    )

    def write_and_count(table: Table, df: DataFrame) -> DataFrame:
        return write_table(
            df.select(*table.columns), table.path(f"{output_dir}/tables")
        ).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("athlete_id").alias("athlete_count"),
        )

    outputs = [
        (table, scan.filter(col("table_name") == table.name)) for table in RECORD_TABLES
    ]
    outputs.append((ACTIVITIES, fetched))
    return union_by_name(
        run_concurrently(spark, [partial(write_and_count, *pair) for pair in outputs])
    )
