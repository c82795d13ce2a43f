"""Detect distance spans that look like vehicle trips or sensor faults, not athlete movement."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    rint,
    try_subtract,
    when,
    zeroifnull,
)

from stridebook.functions.clock import (
    HOUR_MS,
    US_PER_MS,
    on_calendar,
    timestamp_from_ms,
)
from stridebook.functions.values import positive
from stridebook.operators import activities
from stridebook.operators.activities import MAX_RUN_SPEED
from stridebook.operators.frames import BROADCAST_ROWS, skew_join
from stridebook.operators.health import HEALTH_DAY_KEY
from stridebook.operators.intervals import (
    reuse_partitioning,
    with_latest_ending_interval,
)
from stridebook.sinks.folders import job_folder
from stridebook.sinks.tables import materialize, write_table
from stridebook.sources.tables import ACTIVITIES, SPANS, STEPS

SPAN_FIELDS = [
    "athlete_id",
    "row_id",
    "start_time",
    "end_time",
    SPANS.local_time,
    "distance",
]

# A span is anomalous at this many standard deviations or more above the athlete's p90 log speed.
ANOMALY_THRESHOLD = 3.5
# Upper bounds on plausible walking speed (m/s), road or rail speed (m/s) and step length (m).
MAX_WALK_SPEED = 2.5
MAX_VEHICLE_SPEED = 90
MAX_STEP_LENGTH = 2.0
# Longer spans are assumed to have been left open.
MAX_SPAN_MS = 12 * HOUR_MS

# A logged activity explains spans up to this multiple of its mean speed.
_SPEED_MARGIN = 1.5
# Span count at which an athlete's own profile and the prior have equal weight.
_PRIOR_WEIGHT_SPANS = 10
# Lower bound on the log-speed spread, so that a steady walker's first run is not flagged.
_MIN_SPREAD = 0.35
# Z-score of the 90th percentile of a normal distribution.
_P90_SIGMAS = 1.2816


def span_speed() -> Column:
    """Return the speed in m/s, or null unless both distance and duration are positive."""
    return (
        positive(col("distance"))
        * 1000
        / positive(try_subtract("end_time", "start_time"))
    )


def with_evidence(
    spans_df: DataFrame, steps_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Add ``speed``, daily ``steps`` and the ``logged_speed`` of an activity at the span midpoint."""
    daily_steps_df = (
        STEPS.dated(steps_df)
        .groupBy(*HEALTH_DAY_KEY)
        .agg(F.sum("step_count").alias("steps"))
    )
    intervals_df = activities.with_period(
        activities_df.filter(activities.is_timed())
    ).select(
        "athlete_id",
        "start",
        "end",
        (col("distance") / col("moving_time")).alias("speed"),
    )
    midpoint = (on_calendar(col("start_time")) + on_calendar(col("end_time"))) * (
        US_PER_MS // 2
    )
    dated_df = spans_df.select("*", SPANS.local_date)
    joined_df = with_latest_ending_interval(
        dated_df, midpoint, intervals_df, "athlete_id", "row_id", daily_steps_df
    )
    logged_speed = when(col("reach.end") >= midpoint, col("reach.speed"))
    return joined_df.select(
        *dated_df.columns,
        logged_speed.alias("logged_speed"),
        "steps",
        span_speed().alias("speed"),
    )


def materialize_evidence(
    spans_df: DataFrame, steps_df: DataFrame, activities_df: DataFrame
) -> DataFrame:
    """Materialize the result of ``with_evidence``, shuffling the spans only once."""
    with reuse_partitioning(spans_df.sparkSession):
        evidence_df = materialize(
            with_evidence(spans_df, steps_df, activities_df).drop("speed")
        )
    return evidence_df.withColumn("speed", span_speed())


def _not_on_foot() -> Column:
    exceeds_step_distance = col("distance") > positive(col("steps")) * MAX_STEP_LENGTH
    return (col("speed") > MAX_RUN_SPEED) | coalesce(exceeds_step_distance, lit(False))


def movement_profiles(evidence_df: DataFrame) -> DataFrame:
    """Estimate each athlete's log-speed profile, shrunk towards the population median.

    Only spans known to be on foot (walks and logged runs) are used, so vehicle trips cannot bias a
    profile. Walking and running speeds form a bimodal distribution, and a spread across both modes
    would mask anomalies. ``brisk`` is therefore the 90th percentile, and ``spread`` is a standard
    deviation estimated from the slower half.
    """
    is_walk_or_logged = (col("speed") <= MAX_WALK_SPEED) | isnotnull("logged_speed")
    on_foot_speed = when(is_walk_or_logged & ~_not_on_foot(), col("speed"))
    # Pre-aggregate speeds into 1% bins to reduce the number of values per athlete.
    speed_bin = (rint(log(on_foot_speed) * 100) / 100).alias("level")
    quantiles = percentile("level", [0.1, 0.5, 0.9], col("count"))
    stats_df = materialize(
        evidence_df.groupBy("athlete_id", speed_bin)
        .agg(count(on_foot_speed).alias("count"))
        .groupBy("athlete_id")
        .agg(
            F.sum("count").alias("spans"),
            quantiles[2].alias("brisk"),
            ((quantiles[1] - quantiles[0]) / _P90_SIGMAS).alias("spread"),
        )
    )
    prior_p90, prior_spread = stats_df.agg(
        *(percentile_approx(n, 0.5) for n in ("brisk", "spread"))
    ).first()
    weight = col("spans") / (col("spans") + _PRIOR_WEIGHT_SPANS)

    def shrink(name: str, prior: float) -> Column:
        return weight * zeroifnull(name) + (1 - weight) * prior

    # Cap the spread so that an impossible running speed always scores as anomalous.
    max_spread = (math.log(MAX_RUN_SPEED) - col("brisk")) / ANOMALY_THRESHOLD
    spread = least(
        greatest(shrink("spread", prior_spread or 0.0), lit(_MIN_SPREAD)), max_spread
    )
    p90 = shrink("brisk", math.log(MAX_WALK_SPEED) if prior_p90 is None else prior_p90)
    return stats_df.withColumn("brisk", p90).withColumn("spread", spread)


def score_spans(evidence_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Score each span against its athlete's profile and classify it using steps and activities."""
    speed = col("speed")
    distance = col("distance")
    score = col("score")
    duration = try_subtract("end_time", "start_time")
    is_invalid = (
        (distance <= 0)
        | ~duration.between(1, MAX_SPAN_MS)
        | (speed > MAX_VEHICLE_SPEED)
    )
    verdict = (
        when(is_invalid, "sensor_fault")
        .when(score.isNull(), "unscored")
        .when(score < ANOMALY_THRESHOLD, "usual")
        .when(speed <= col("logged_speed") * _SPEED_MARGIN, "logged_activity")
        .when(_not_on_foot(), "vehicle")
        .otherwise("unusual")
    )
    if profiles_df.count() <= BROADCAST_ROWS:
        joined_df = evidence_df.join(broadcast(profiles_df), "athlete_id", "left")
    else:
        joined_df = skew_join(
            evidence_df, profiles_df, ["athlete_id"], "left", spread_by="row_id"
        )
    scored_df = joined_df.withColumn(
        "score", (log(speed) - col("brisk")) / col("spread")
    )
    return scored_df.withColumn("verdict", verdict)


def span_anomaly_scores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit a speed profile per athlete and score each span by how far it exceeds that profile.

    ``verdict`` is 'sensor_fault' for impossible values and for spans with no movement or left open,
    'unscored' if speed is null, and 'usual' for a low score. A high score is 'logged_activity' if
    an activity explains it, 'vehicle' if speed or daily steps rule out walking and running, and
    'unusual' otherwise. The profiles are saved as the ``model``.
    """
    output_dir = job_folder(spark, "span_anomaly_scores", output)
    spans_df = SPANS.read(spark, data_dir)
    steps_df = STEPS.read(spark, data_dir)
    activities_df = activities.get_latest_activities(ACTIVITIES.read(spark, data_dir))
    evidence_df = materialize_evidence(
        spans_df.select(*SPAN_FIELDS), steps_df, activities_df
    )
    profiles_df = write_table(movement_profiles(evidence_df), f"{output_dir}/model")
    return score_spans(evidence_df, profiles_df).select(
        "athlete_id",
        "row_id",
        timestamp_from_ms(col("start_time")).alias("span_start"),
        "distance",
        "speed",
        exp("brisk").alias("brisk_speed"),
        "score",
        "verdict",
    )
