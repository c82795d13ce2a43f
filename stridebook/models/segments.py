"""K-means segmentation of athletes by their running habits."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from stridebook.functions.clock import week_start
from stridebook.functions.units import pace, run_miles
from stridebook.models.examples import build_feature_array, order_deterministically
from stridebook.operators import activities
from stridebook.operators.frames import union_by_name
from stridebook.operators.quantiles import exact_median
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources.tables import ACTIVITIES

HABIT_FEATURES = ["runs_per_week", "median_miles", "median_pace"]

_MAX_INITIALISATIONS = 5


def running_habits(runs: DataFrame) -> DataFrame:
    """Compute each athlete's timed runs per active week, and exact median distance and pace."""
    metrics = {
        "median_miles": run_miles(col("distance")),
        "median_pace": pace(col("moving_time"), col("distance")),
    }
    timed_runs = runs.filter(activities.is_timed()).withColumns(
        {"week": week_start("date"), **metrics}
    )
    timed_runs = materialize(timed_runs.select("athlete_id", "week", *metrics))
    unpivoted = timed_runs.unpivot("athlete_id", list(metrics), "habit", "value")
    medians = exact_median(
        unpivoted, ["athlete_id", "habit"], col("value")
    ).withColumns({name: when(col("habit") == name, col("median")) for name in metrics})
    frequency = timed_runs.groupBy("athlete_id").agg(
        (count("*") / count_distinct("week")).alias("runs_per_week")
    )
    by_athlete = union_by_name([frequency, medians]).groupBy("athlete_id")
    return by_athlete.agg(*(F.max(name).alias(name) for name in HABIT_FEATURES))


def _compute_scaling_stats(habits: DataFrame) -> Row:
    """Return each feature's ``mean`` and standard deviation (``spread``, 0 if constant)."""
    return habits.agg(
        *(
            struct(
                avg(name).alias("mean"),
                when(F.max(name) > F.min(name), stddev_pop(name))
                .otherwise(0)
                .alias("spread"),
            ).alias(name)
            for name in HABIT_FEATURES
        )
    ).first()


def _fit_centroids(features_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    distinct_points = (
        features_df.select("features").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        return sorted(point.features for point in distinct_points)
    for seed in range(_MAX_INITIALISATIONS):
        estimator = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-3
        )
        model = estimator.fit(order_deterministically(features_df, "athlete_id"))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid nearest to ``features``."""
    squared_distances = array(
        *(
            sum((get("features", i) - z) ** 2 for i, z in enumerate(centroid))
            for centroid in centroids
        )
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def athlete_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4, output: str | None = None
) -> DataFrame:
    """Cluster runners by run frequency, distance and pace.

    K-means is fitted on z-scores, and segments are numbered by ascending run frequency.
    Writes the centroids to ``centres``, both as z-scores and in the original units.
    """
    output_dir = job_folder(spark, "athlete_segments", output)
    habits = materialize(
        running_habits(activities.get_latest_runs(ACTIVITIES.read(spark, data_dir)))
    )
    scaling_stats = _compute_scaling_stats(habits)
    if scaling_stats.runs_per_week.mean is None:
        return habits.withColumn("segment", lit(0))

    z_scores = [
        try_divide(col(name) - mean, lit(stddev))
        for name, (mean, stddev) in zip(HABIT_FEATURES, scaling_stats)
    ]
    features_df = habits.select("*", build_feature_array(z_scores))
    centroids = _fit_centroids(features_df, segments)

    centroids_df = spark.tvf.posexplode(lit(centroids)).toDF("segment", "z_scores")
    unscaled_cols = {
        name: get("z_scores", i) * scaling_stats[name].spread + scaling_stats[name].mean
        for i, name in enumerate(HABIT_FEATURES)
    }
    write_table(centroids_df.withColumns(unscaled_cols), f"{output_dir}/centres")
    return features_df.select(
        *habits.columns, _nearest_centroid(centroids).alias("segment")
    )
