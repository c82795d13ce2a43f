"""Find athletes with similar training patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date

from stridebook.operators import activities
from stridebook.operators.neighbours import nearest_neighbours
from stridebook.sources.tables import ACTIVITIES


def mileage_profiles(runs: DataFrame) -> DataFrame:
    """Build a sparse mileage vector for each runner, with one dimension per week."""
    weeks = sort_array(
        collect_list(struct(unix_date("week_start").alias("week"), "miles"))
    )
    return (
        activities.weekly_miles(runs)
        .groupBy(col("athlete_id").alias("id"))
        .agg(weeks.week.alias("axes"), weeks.miles.alias("values"))
    )


def similar_athletes(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find each runner's nearest neighbours by weekly mileage profile.

    The search is approximate beyond a few thousand runners; ``gap_miles`` is always the exact
    Euclidean distance between the two profiles.
    """
    profiles = mileage_profiles(
        activities.get_latest_runs(ACTIVITIES.read(spark, data_dir))
    )
    neighbours = nearest_neighbours(profiles, peers)
    return neighbours.toDF("athlete_id", "peer_rank", "peer_id", "gap_miles")
