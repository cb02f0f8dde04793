"""Beta distribution quantiles, computed at a small constant cost for any parameters.

On the log-odds scale a beta density is unimodal with two exponential tails, even when it is unbounded at 0 or 1.
It is integrated numerically on that scale, over a grid that is fine near the mode and coarser in the tails.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_GRID_CELLS = 1_024
_BATCH_ROWS = 256

# Each side of the grid spans _PEAK_WIDTHS peak widths, then extends until the tail decays by exp(-_TAIL_DECAY).
_PEAK_WIDTHS, _TAIL_DECAY = 6, 20


def beta_quantile(
    alpha: Column | str, beta: Column | str, probability: float
) -> Column:
    """Return the beta inverse CDF at ``probability``, accurate to about 1e-4. Shape parameters must be positive."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")

    def compute_batch(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        quantiles = np.empty(len(alphas))
        for start in range(0, len(quantiles), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            quantiles[rows] = _compute_quantiles(
                alphas[rows].to_numpy()[:, None],
                betas[rows].to_numpy()[:, None],
                probability,
            )
        return pa.array(quantiles)

    return F.arrow_udf(compute_batch, "double")(alpha, beta)


def _compute_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    # Clamp to machine epsilon, since a very small parameter may have been rounded to 0.
    alpha, beta = (
        np.maximum(parameter, np.finfo(float).eps) for parameter in (alpha, beta)
    )
    width = np.minimum(np.sqrt(1 / alpha + 1 / beta), 1)
    # A parameter below 1 flattens the peak into a plateau, so the grid must be finest at its edge instead.
    centre = np.log(np.maximum(alpha, 1) / np.maximum(beta, 1))
    left, right = (
        np.arcsinh(_PEAK_WIDTHS + _TAIL_DECAY / (rate * width))
        for rate in (alpha, beta)
    )
    step = (left + right) / _GRID_CELLS

    midpoints = (np.arange(_GRID_CELLS) + 0.5) * step - left
    log_odds = centre + width * np.sinh(midpoints)
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        midpoints
    )
    excess_mass = masses.cumsum(axis=1) - probability * masses.sum(
        axis=1, keepdims=True
    )

    cell = (excess_mass >= 0).argmax(axis=1, keepdims=True)
    grid_position = (
        cell
        + 1
        - np.take_along_axis(excess_mass, cell, axis=1)
        / np.take_along_axis(masses, cell, axis=1)
    )
    return np.exp(
        -np.logaddexp(0, -(centre + width * np.sinh(grid_position * step - left)))
    ).ravel()
