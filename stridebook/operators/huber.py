"""Per-key Huber linear regression that scales to groups of any size.

Spark aggregates each key's points into bins, and each task fits many keys at once. Points are
binned by their residual from the previous fit, with finer bins near the loss thresholds (+/-delta).
A bin that crosses neither threshold contributes the same gradient as its individual points, so the
fit has converged once no bin with significant weight crosses one. Until then, the key's points are
re-binned against the updated fit.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    floor,
    lit,
    log1p,
    signum,
    sort_array,
    struct,
    var_pop,
)

from stridebook.operators.frames import skew_join, union_by_name
from stridebook.sinks.tables import materialize

logger = logging.getLogger(__name__)

_MIN_BIN_WIDTH = 1e-6
_BIN_FIELDS = ("x", "y", "count", "low", "high", "variance")


def huber_lines(
    points: DataFrame,
    key: str,
    delta: float,
    least_x_values: int = 2,
    max_passes: int = 30,
) -> DataFrame:
    """Regress ``y`` on ``x`` per key, returning ``size``, ``intercept``, ``slope`` and ``loss``.

    The key must be a bigint, and ``point_id`` must be unique within a key. ``x`` must have low
    cardinality per key (e.g. dates); keys with fewer than ``least_x_values`` distinct values are
    dropped. Keys that have not converged after ``max_passes`` keep their latest fit with
    ``is_final`` set to false, and a warning is logged.
    """
    pending_fits = (
        points.groupBy(key)
        .agg(
            F.count("*").alias("size"),
            avg("y").alias("intercept"),
            lit(0.0).alias("slope"),
            count_distinct("x").alias("x_values"),
        )
        .filter(col("x_values") >= least_x_values)
    )
    residual = col("y") - col("intercept") - col("slope") * col("x")
    excess = F.abs(residual) - delta
    log_bin = floor(2 * signum(excess) * log1p(F.abs(excess) / _MIN_BIN_WIDTH))
    bin_id = 2 * log_bin + (residual > 0).cast("int")

    converged_fits = []
    for _ in range(max_passes):
        binned = skew_join(
            points, pending_fits, [key], spread_by="point_id"
        ).withColumn("bin", bin_id)
        fits = materialize(_fit_bins(binned, key, delta))
        converged_fits.append(fits.filter("is_final"))
        pending_fits = fits.filter("NOT is_final")
        if pending_fits.isEmpty():
            return union_by_name(converged_fits)
    logger.warning(
        "%d lines still moved after %d passes", pending_fits.count(), max_passes
    )
    return union_by_name([*converged_fits, pending_fits])


def _fit_bins(points: DataFrame, key: str, delta: float) -> DataFrame:
    bins = points.groupBy(key, "x", "bin").agg(
        avg("y").alias("y"),
        F.count("*").alias("count"),
        F.min("y").alias("low"),
        F.max("y").alias("high"),
        var_pop("y").alias("variance"),
    )
    bins_by_key = bins.groupBy(key).agg(
        F.sum("count").alias("size"),
        sort_array(collect_list(struct(*_BIN_FIELDS))).alias("bins"),
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_idx = pc.list_parent_indices(batch["bins"]).to_numpy()
            fields = [field.to_numpy() for field in batch["bins"].flatten().flatten()]
            fits = _fit_lines(group_idx, *fields, delta)
            yield pa.record_batch({key: batch[key], "size": batch["size"], **fits})

    fit_schema = "intercept double, slope double, loss double, is_final boolean"
    return bins_by_key.mapInArrow(
        fit_batches, f"{key} bigint, size bigint, {fit_schema}"
    )


def _fit_lines(
    group_idx, x, y, count, y_min, y_max, variance, delta
) -> dict[str, np.ndarray]:
    x_mean = np.bincount(group_idx, count * x) / np.bincount(group_idx, count)
    x = x - x_mean[group_idx]
    with np.errstate(all="ignore"):
        intercept, slope, loss = _minimise_huber_loss(group_idx, x, y, count, delta)

    y_pred = intercept[group_idx] + slope[group_idx] * x
    is_quadratic = (y_min - y_pred >= -delta) & (y_max - y_pred <= delta)
    is_linear = (y_min - y_pred >= delta) | (y_max - y_pred <= -delta)
    within_bin_loss = count * variance / 2
    error_bound = np.bincount(group_idx, within_bin_loss * ~(is_quadratic | is_linear))
    return {
        "intercept": intercept - slope * x_mean,
        "slope": slope,
        "loss": loss + np.bincount(group_idx, within_bin_loss * is_quadratic),
        "is_final": ~(error_bound > 1e-11 * (1 + loss)),
    }


def _minimise_huber_loss(
    group_idx, x, y, count, delta
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise each group's Huber loss using a damped Newton method.

    A fully damped step is equivalent to iteratively reweighted least squares, which guarantees
    descent. A fit has converged only when even that step no longer reduces its loss.
    """

    def sum_by_group(values):
        return np.bincount(group_idx, count * values)

    def compute_loss(intercept, slope):
        error = np.abs(y - intercept[group_idx] - slope[group_idx] * x)
        return sum_by_group(
            np.where(error <= delta, error * error / 2, delta * (error - delta / 2))
        )

    intercept = sum_by_group(y) / sum_by_group(1)
    slope = np.zeros_like(intercept)
    damping = np.ones_like(intercept)
    loss = compute_loss(intercept, slope)
    is_active = np.ones(len(intercept), bool)
    while is_active.any():
        residual = y - intercept[group_idx] - slope[group_idx] * x
        clipped_residual = np.clip(residual, -delta, delta)
        weight = np.where(
            clipped_residual == residual,
            1,
            damping[group_idx] * clipped_residual / residual,
        )
        g0 = sum_by_group(clipped_residual)
        g1 = sum_by_group(clipped_residual * x)
        h00 = sum_by_group(weight)
        h01 = sum_by_group(weight * x)
        h11 = sum_by_group(weight * x * x)
        determinant = h00 * h11 - h01 * h01
        new_intercept = intercept + (h11 * g0 - h01 * g1) / determinant
        new_slope = slope + (h00 * g1 - h01 * g0) / determinant
        new_loss = compute_loss(new_intercept, new_slope)

        improved = is_active & (new_loss < loss)
        for current, candidate in (
            (intercept, new_intercept),
            (slope, new_slope),
            (loss, new_loss),
        ):
            current[improved] = candidate[improved]
        is_active &= improved | (damping < 1)
        damping = np.clip(np.where(improved, damping / 4, damping * 16), 1e-10, 1)
    return intercept, slope, loss
