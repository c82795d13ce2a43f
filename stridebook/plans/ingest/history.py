"""Activity version history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from stridebook.operators.frames import semi_join
from stridebook.operators.running import BLOCK_COLUMN, assign_range_blocks
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import write_table
from stridebook.sources.tables import ACTIVITIES

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = ["type", "distance", "moving_time", "activity_name"]

_BLOCK_KEY = ["activity_id", BLOCK_COLUMN]


def build_versions(fetched: DataFrame) -> DataFrame:
    """Collapse an activity's consecutive fetches with identical tracked values into one version.

    Changes are detected within range blocks and then reconciled across block boundaries, so a
    frequently polled activity is not sorted in a single task.
    """
    deduped = fetched.select(
        "activity_id", "athlete_id", "fetched_at", *TRACKED_COLUMNS
    ).distinct()
    fetches = assign_range_blocks(deduped, ["activity_id", "fetched_at"])
    # Only a block's first and last activity can span blocks, so broadcast two rows per block.
    boundary_ids = explode(array(F.min("activity_id"), F.max("activity_id"))).alias(
        "activity_id"
    )
    boundary_fetches = semi_join(
        fetches, broadcast(fetches.groupBy(BLOCK_COLUMN).agg(boundary_ids))
    )
    boundary_state = broadcast(
        _merge_block_boundaries(_with_edit_flag(boundary_fetches))
    )

    version_no = zeroifnull("versions_before") + row_number().over(_block_window())
    return (
        _with_edit_flag(fetches)
        .join(boundary_state, _BLOCK_KEY, "left")
        .filter(coalesce("edited", "opens", lit(True)))
        .select(
            "activity_id",
            version_no.cast("int").alias("version_no"),
            "athlete_id",
            *TRACKED_COLUMNS,
            col("fetched_at").alias("valid_from"),
            coalesce(lead("fetched_at").over(_block_window()), "next_version_at").alias(
                "valid_to"
            ),
        )
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy("fetched_at")


def _with_edit_flag(fetches: DataFrame) -> DataFrame:
    """Add ``edited``: whether a fetch differs from the previous one in its block; null if none."""
    previous = struct(
        *(lag(name).over(_block_window()).alias(name) for name in TRACKED_COLUMNS)
    )
    has_previous = lag("fetched_at").over(_block_window()).isNotNull()
    return fetches.withColumn(
        "edited", when(has_previous, struct(*TRACKED_COLUMNS) != previous)
    )


def _merge_block_boundaries(fetches: DataFrame) -> DataFrame:
    """Reconcile activity versions across block boundaries.

    For each activity and block, returns whether the block starts with a new version, the number of
    versions in earlier blocks, and the start time of the first version in any later block.
    """
    block_summaries = fetches.groupBy(*_BLOCK_KEY).agg(
        min_by(struct(*TRACKED_COLUMNS), "fetched_at").alias("first_state"),
        max_by(struct(*TRACKED_COLUMNS), "fetched_at").alias("last_state"),
        F.min("fetched_at").alias("first_fetch"),
        F.min(when(col("edited"), col("fetched_at"))).alias("first_edit"),
        count_if("edited").alias("edits"),
    )
    activity_window = Window.partitionBy("activity_id")
    ordered_window = activity_window.orderBy(BLOCK_COLUMN)
    following_window = activity_window.orderBy(desc(BLOCK_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    version_count = col("edits") + col("opens").cast("int")
    first_version_at = when(col("opens"), col("first_fetch")).otherwise(
        col("first_edit")
    )
    starts_version = ~col("first_state").eqNullSafe(
        lag("last_state").over(ordered_window)
    )
    return block_summaries.withColumn("opens", starts_version).select(
        *_BLOCK_KEY,
        "opens",
        (F.sum(version_count).over(ordered_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_version_at).over(following_window).alias("next_version_at"),
    )


def activity_edit_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store every version of each activity with its validity period, for auditing past logs.

    Writes the ``history`` table. ``valid_to`` is null for the current version.
    """
    output_dir = job_folder(spark, "activity_edit_history", output)
    return write_table(
        build_versions(ACTIVITIES.read(spark, data_dir)), f"{output_dir}/history"
    )
