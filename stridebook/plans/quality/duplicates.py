"""Group duplicate uploads of the same workout from multiple devices.

Two uploads match if they have the same athlete and type, start at most two minutes apart and
differ in distance by at most five percent. Enumerating all pairs would be quadratic in a dense
cluster, so each upload gets edges to only a few matches (``witnesses``), chosen to preserve the
connected components.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    log,
    sequence,
    struct,
)

from stridebook.functions.clock import SECOND_US, to_epoch_us, slot
from stridebook.operators import activities
from stridebook.operators.components import connected_components
from stridebook.operators.frames import skew_join, union_by_name
from stridebook.sinks.tables import materialize
from stridebook.sources.tables import ACTIVITIES

START_TOLERANCE_US = 120 * SECOND_US
MIN_DISTANCE_PERCENT = 95

_BLOCKING_KEY = ["athlete_id", "type"]
# On a log scale, bands are slightly narrower than the tolerance and the search radius slightly
# wider, so rounding can neither put non-matching distances in one band nor miss a match.
_TOLERANCE = math.log(100 / MIN_DISTANCE_PERCENT)
_BAND = 0.99 * _TOLERANCE
_REACH = 1.01 * _TOLERANCE


def find_duplicate_groups(latest_activities: DataFrame) -> DataFrame:
    """Return activities that have duplicates, grouped by connected component of their matches."""
    uploads = latest_activities.filter(
        "start_date IS NOT NULL AND type IS NOT NULL AND distance > 0"
    ).select(
        *_BLOCKING_KEY,
        "activity_id",
        to_epoch_us(col("start_date")).alias("start"),
        "distance"
    )
    uploads = uploads.withColumn("cell", slot(col("start"), START_TOLERANCE_US))
    buckets = _find_candidate_buckets(uploads)
    candidates = materialize(
        skew_join(uploads, buckets, buckets.columns, "semi", spread_by="activity_id")
    )

    edges = _build_edges(candidates.withColumn("band", _band()))
    non_roots = connected_components(edges).toDF("activity_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("activity_id", col("group_id"))
    return (
        union_by_name(
            [
                skew_join(
                    non_roots, group_sizes, ["group_id"], spread_by="activity_id"
                ),
                roots,
            ]
        )
        .join(candidates, "activity_id")
        .select("activity_id", "athlete_id", "group_id", "group_size")
        .withColumn("is_kept", col("activity_id") == col("group_id"))
    )


def _band(offset: float = 0) -> Column:
    return floor((log("distance") + offset) / _BAND)


def _build_edges(uploads: DataFrame) -> DataFrame:
    """Build match edges, with the lowest id representing uploads of the same start and band.

    Any upload that matches a member of such a group also matches its minimum or maximum distance,
    so only those two are probed. This leaves at most two rows per group to sort, however many
    near-duplicates it has.
    """
    group_key = [*_BLOCKING_KEY, "cell", "start", "band"]
    distance_bounds = array_distinct(array(F.min("distance"), F.max("distance")))
    groups = uploads.groupBy(*group_key).agg(
        F.min("activity_id").alias("first_id"), distance_bounds.alias("extremes")
    )
    representatives = groups.select(
        *group_key,
        col("first_id").alias("activity_id"),
        explode("extremes").alias("distance")
    )
    group_edges = skew_join(uploads, groups, group_key, spread_by="activity_id")
    return group_edges.select("activity_id", "first_id").union(
        _build_spanning_edges(representatives)
    )


def _find_candidate_buckets(uploads: DataFrame) -> DataFrame:
    """Find time buckets that, with an adjacent bucket, hold multiple uploads for a blocking key."""
    bucket = col("cell")
    return (
        uploads.select(*_BLOCKING_KEY, explode(array(bucket - 1, bucket)).alias("cell"))
        .groupBy(*_BLOCKING_KEY, "cell")
        .count()
        .filter("count > 1")
        .select(*_BLOCKING_KEY, explode(array(bucket, bucket + 1)).alias("cell"))
    )


def _build_spanning_edges(uploads: DataFrame) -> DataFrame:
    """Build a sparse edge set with the same connected components as the full match graph.

    Uploads in the same time bucket and distance band form a clique, so one edge into it is enough.
    If any member within the start tolerance matches on distance, then so does the shortest or the
    longest such member; a running minimum and maximum find both.
    """
    upload = struct("distance", "activity_id")
    members = uploads.select(
        *_BLOCKING_KEY, "cell", "band", "start", upload.alias("member")
    )
    probes = (
        uploads.withColumn("cell", explode(array(col("cell") - 1, "cell")))
        .withColumn("band", explode(sequence(_band(-_REACH), _band(_REACH))))
        .withColumn("start", col("start") - START_TOLERANCE_US)
    )
    window = Window.partitionBy(*_BLOCKING_KEY, "cell", "band").orderBy(desc("start"))
    match_candidates = array(F.min("member").over(window), F.max("member").over(window))
    distances = ["distance", "witness.distance"]
    return (
        union_by_name([members, probes])
        .withColumn("witnesses", match_candidates)
        .filter("activity_id IS NOT NULL")
        .withColumn("witness", explode(array_compact("witnesses")))
        .filter(100 * least(*distances) >= MIN_DISTANCE_PERCENT * greatest(*distances))
        .select("activity_id", col("witness.activity_id").alias("witness_id"))
    )


def duplicate_activity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads of the same workout from multiple devices to avoid double counting its miles.

    The group id is the lowest activity id in the group, and that activity is the one to keep.
    """
    return find_duplicate_groups(
        activities.get_latest_activities(ACTIVITIES.read(spark, data_dir))
    )
