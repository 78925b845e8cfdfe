"""The phi-K coefficient of a contingency table (Baak, Koopman, Snoek and Klous 2020, arXiv:1811.11440).

Phi-K is the correlation at which a bivariate normal distribution, binned to the shape of the table, has the same
chi-square distance from independence as the table. Distances are scaled between the noise pedestal (the chi-square
expected from noise alone) and the maximum possible chi-square.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The normal distribution is discretized into equal-width bins between -5 and 5.
_GRID_SPAN = 5.0
_TOLERANCE = 1e-9

_PANELS = 192
_NODES_PER_PANEL = 6
_BISECTION_STEPS = 36


def phi_k(chi2: Column, row_count: Column, bins_a: Column, bins_b: Column) -> Column:
    """Compute phi-K (0 to 1) for a table of `bins_a` by `bins_b` non-empty bins. Returns null if `chi2` is null."""
    pedestal = (bins_a - 1) * (bins_b - 1)
    max_chi2 = row_count * (F.least(bins_a, bins_b) - 1)
    strength = F.when(chi2 <= pedestal + _TOLERANCE, 0.0).otherwise(
        F.try_divide(chi2 - pedestal, max_chi2 - pedestal)
    )
    return F.arrow_udf(_solve_correlations_arrow, "double")(
        strength, F.least(bins_a, bins_b), F.greatest(bins_a, bins_b)
    )


def _solve_correlations_arrow(
    strength: pa.Array, rows: pa.Array, columns: pa.Array
) -> pa.Array:
    strengths = strength.to_numpy(zero_copy_only=False)
    shapes = np.column_stack([rows.to_numpy(), columns.to_numpy()])
    result = np.where(strengths > 1 - _TOLERANCE, 1.0, strengths)
    needs_solving = (strengths > 0) & (strengths <= 1 - _TOLERANCE)
    for shape in np.unique(shapes[needs_solving], axis=0):
        mask = needs_solving & (shapes == shape).all(axis=1)
        result[mask] = solve_correlations(strengths[mask], *shape)
    return pa.array(result, from_pandas=True)


def solve_correlations(strengths: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """Find the smallest correlation at which a `rows` by `columns` grid reaches each of the given strengths.

    A strength is a fraction of the grid's chi-square distance at correlation 1. The search is over the angle
    arcsin(correlation). The distance is not necessarily monotonic, so it is tabulated first, and bisection starts in
    the first panel that reaches the target.
    """
    x = np.linspace(-_GRID_SPAN, _GRID_SPAN, rows + 1)
    y = np.linspace(-_GRID_SPAN, _GRID_SPAN, columns + 1)
    expected_probs = np.outer(
        _normal_bin_probabilities(x), _normal_bin_probabilities(y)
    )

    def chi2_distance(deltas: np.ndarray) -> np.ndarray:
        return (deltas**2 / expected_probs).sum(axis=(-2, -1))

    angles = np.linspace(0, np.pi / 2, _PANELS + 1)
    panel_deltas = _cell_probability_deltas(angles[:-1], angles[1:], x, y)
    deltas = np.cumsum(panel_deltas, axis=0)
    targets = strengths * chi2_distance(deltas[-1])
    panel = np.searchsorted(np.maximum.accumulate(chi2_distance(deltas)), targets)

    start = angles[panel]
    low = angles[panel]
    high = angles[panel + 1]
    deltas_at_start = deltas[panel] - panel_deltas[panel]
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        reached = (
            chi2_distance(
                deltas_at_start + _cell_probability_deltas(start, middle, x, y)
            )
            >= targets
        )
        low = np.where(reached, low, middle)
        high = np.where(reached, middle, high)
    return np.sin(high)


def _normal_bin_probabilities(edges: np.ndarray) -> np.ndarray:
    return np.diff([math.erf(edge / math.sqrt(2)) / 2 for edge in edges])


def _cell_probability_deltas(
    start: np.ndarray, end: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute the change in each cell's probability as the angle moves from each `start` to its `end`.

    By Plackett's identity, the derivative of the CDF with respect to the correlation equals the density at that point.
    The derivative is integrated by Gauss-Legendre quadrature at each grid corner, and each cell combines its four
    corners.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_NODES_PER_PANEL)
    half_width = (end - start)[:, None] / 2
    angle = (start[:, None] + half_width * (nodes + 1))[..., None, None]
    diff = np.subtract.outer(x, y)
    product = np.outer(x, y)
    integrand = np.exp(
        -(diff**2) / (2 * np.cos(angle) ** 2) - product / (1 + np.sin(angle))
    ) / (2 * np.pi)
    cdf_deltas = np.einsum("an,anxy->axy", half_width * weights, integrand)
    return np.diff(np.diff(cdf_deltas, axis=1), axis=2)
