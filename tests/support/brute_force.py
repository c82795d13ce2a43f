"""Brute-force reference implementations that are slow but easy to verify."""

import numpy as np


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return float(
        np.where(abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2).sum()
    )


def minimize_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss of a linear fit by nested bisection on slope and intercept."""

    def find_root(negative_gradient) -> float:
        low, high = -1e5, 1e5
        for _ in range(52):
            middle = (low + high) / 2
            low, high = (
                (middle, high) if negative_gradient(middle) > 0 else (low, middle)
            )
        return low

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * x
        return detrended - find_root(
            lambda intercept: (detrended - intercept).clip(-2, 2).sum()
        )

    return huber_loss(
        compute_residuals(
            find_root(lambda slope: compute_residuals(slope).clip(-2, 2) @ x)
        )
    )
