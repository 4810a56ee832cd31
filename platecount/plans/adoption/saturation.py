"""Fit S-curves whose saturation level is estimated instead of assumed to be 100 percent.

The curve is ``saturation / (1 + exp(-slope * (t - midpoint)))``, fitted to the untransformed
shares. For a given slope and midpoint the optimal saturation has a closed form, so a grid search
over those two finds starting points, which damped Gauss-Newton iterations then refine. Spark
collects each market into one row; each task fits its markets in vectorized batches.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.functions.months import month_index

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_POINTS = 12

# Units: saturation in percent, slope in log-odds per month, midpoint as a month index.
PARAM_BOUNDS = {
    "saturation": (0.0, 100.0),
    "slope": (0.0, 0.5),
    "midpoint": (-60.0, 300.0),
}

_RESULT_COLUMNS = [*PARAM_BOUNDS, "rmse"]
_LOWER, _UPPER = np.array(list(PARAM_BOUNDS.values())).T
_GRID_SLOPES = _UPPER[1] * np.linspace(0, 1, 24) ** 2
_GRID_MIDPOINTS = np.linspace(_LOWER[2], _UPPER[2], 181)
_SLOPE_BANDS = 4
_MARKET_BATCH_SIZE = 32

# A fit has converged when the relative change in its squared error falls below this tolerance.
_TOLERANCE = 1e-8
_MOST_STEPS = 20_000


def fit_saturation(points: DataFrame) -> DataFrame:
    """Return the best-fit parameters and ``rmse`` for each market with enough smoothed shares."""
    fit_udf = F.pandas_udf(
        best_curves, ", ".join(f"{name} double" for name in _RESULT_COLUMNS)
    )
    return (
        points.where(F.col("total") > 0)
        .groupBy("country")
        .agg(
            F.collect_list(
                F.struct(month_index("reg_month").alias("t"), "share")
            ).alias("points")
        )
        .withColumn("n_points", F.size("points"))
        .where(F.col("n_points") >= MIN_POINTS)
        .withColumn("curve", fit_udf("points.t", "points.share"))
        .select("country", "n_points", "curve.*")
    )


def best_curves(months: pd.Series, shares: pd.Series) -> pd.DataFrame:
    """Fit a curve to each series in a batch and return its parameters and RMSE."""
    t = np.unique(np.concatenate(months.to_list()))
    mask, share = np.zeros((2, len(months), 1, len(t)))
    for row, (market_months, market_shares) in enumerate(zip(months, shares)):
        columns = t.searchsorted(market_months)
        mask[row, 0, columns], share[row, 0, columns] = 1, market_shares

    grid = np.stack(
        np.meshgrid([0], _GRID_SLOPES, _GRID_MIDPOINTS, indexing="ij"), axis=-1
    )
    grid = grid.reshape(_SLOPE_BANDS, -1, 3)
    unit_curves = _unit_logistic(grid, t)
    fits = []
    for offset in range(0, len(months), _MARKET_BATCH_SIZE):
        batch = slice(offset, offset + _MARKET_BATCH_SIZE)
        initial_params = _select_initial_params(
            grid, unit_curves, mask[batch], share[batch]
        )
        fits.append(_optimize_params(initial_params, t, mask[batch], share[batch]))
    return pd.DataFrame(np.concatenate(fits), columns=_RESULT_COLUMNS)


def _unit_logistic(params: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Evaluate the logistic curves at ``t`` with a saturation of 1."""
    return 1 / (1 + np.exp(np.minimum(params[..., 1:2] * (params[..., 2:3] - t), 300)))


def _solve_saturation(dot_product: np.ndarray, squared_norm: np.ndarray) -> np.ndarray:
    return np.clip(dot_product / squared_norm, _LOWER[0], _UPPER[0])


def _select_initial_params(
    grid: np.ndarray, unit_curves: np.ndarray, mask: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Select the best grid point for each market and slope band.

    Each band gets its own starting point because flat and steep curves have separate local minima.
    """
    dot_product, squared_norm = (
        np.tensordot(series[:, 0], grid_values, (-1, -1))
        for series, grid_values in ((share, unit_curves), (mask, unit_curves**2))
    )
    saturation = _solve_saturation(dot_product, squared_norm)
    best_idx = (saturation * (saturation * squared_norm - 2 * dot_product)).argmin(
        axis=-1
    )
    return grid[np.arange(_SLOPE_BANDS), best_idx]


def _optimize_params(
    params: np.ndarray, t: np.ndarray, mask: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Optimize all starting points within the bounds and return each market's best fit and RMSE."""

    def project_and_score(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.clip(candidates, _LOWER, _UPPER)
        unit_curve = _unit_logistic(candidates, t) * mask
        candidates[..., 0] = _solve_saturation(
            (unit_curve * share).sum(-1), (unit_curve**2).sum(-1)
        )
        return candidates, ((candidates[..., :1] * unit_curve - share) ** 2).sum(-1)

    params, sse = project_and_score(params)
    damping = np.full(sse.shape, 1e-3)
    is_active = np.ones(sse.shape, bool)
    for _ in range(_MOST_STEPS):
        trial, trial_sse = project_and_score(
            params + _levenberg_marquardt_step(params, damping, t, mask, share)
        )
        is_better = is_active & (trial_sse < sse)
        is_active &= abs(trial_sse - sse) > _TOLERANCE * (sse + _TOLERANCE)
        params[is_better], sse[is_better] = trial[is_better], trial_sse[is_better]
        damping = np.clip(np.where(is_better, damping / 5, damping * 5), 1e-12, 1e30)
        if not is_active.any():
            break
    else:
        raise ArithmeticError(f"an S-curve has not converged after {_MOST_STEPS} steps")

    best_idx = np.arange(len(params)), sse.argmin(axis=1)
    return np.column_stack([params[best_idx], np.sqrt(sse / mask.sum(-1))[best_idx]])


def _levenberg_marquardt_step(
    params: np.ndarray,
    damping: np.ndarray,
    t: np.ndarray,
    mask: np.ndarray,
    share: np.ndarray,
) -> np.ndarray:
    """Compute a Levenberg-Marquardt step, holding parameters at an active bound fixed."""
    saturation, slope, midpoint = np.split(params, 3, axis=-1)
    unit_curve = _unit_logistic(params, t) * mask
    derivative = saturation * unit_curve * (1 - unit_curve)
    jacobian = np.stack(
        [unit_curve, derivative * (t - midpoint), -derivative * slope], axis=-2
    )
    neg_gradient = jacobian @ (share - saturation * unit_curve)[..., None]
    is_free = np.where(neg_gradient[..., 0] > 0, params < _UPPER, params > _LOWER)[
        ..., None
    ]
    jacobian = jacobian * is_free
    normal_matrix = jacobian @ jacobian.swapaxes(-1, -2)
    damped_matrix = normal_matrix + np.eye(3) * (
        normal_matrix * damping[..., None, None] + 1e-12
    )
    return np.linalg.solve(damped_matrix, neg_gradient * is_free)[..., 0]
