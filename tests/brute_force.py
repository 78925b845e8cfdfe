"""Brute-force reference implementations of the distributed computations, written directly from their definitions."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np

_erf = np.vectorize(math.erf)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of (positive, negative) pairs in which the positive scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean precision, using each positive row's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize summed log loss + 0.5 * ||coefficients||^2 by Newton's method. Return coefficients, then intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        proba = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (proba * (1 - proba))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (proba - labels) + penalty @ weights
        )
    return weights


def standardize(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    """Z-score columns using the training mean and population stddev. Missing values and constant columns become 0."""
    observed = np.ma.masked_invalid(train_values)
    stddev = np.ma.masked_where(observed.ptp(axis=0) == 0, observed.std(axis=0))
    return ((np.ma.masked_invalid(values) - observed.mean(axis=0)) / stddev).filled(0)


def tree_value(
    nodes: Sequence[Mapping], row: Mapping, subset: Sequence[str], node_index: int = 0
) -> float:
    """Return a tree's expected output given a feature subset, using a cover-weighted average at all other splits."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    left = node["left_child"]
    right = node["right_child"]
    if node["feature"] in subset:
        value = row[node["feature"]]
        return tree_value(
            nodes,
            row,
            subset,
            right if value is not None and value > node["threshold"] else left,
        )
    return (
        sum(
            nodes[child]["cover"] * tree_value(nodes, row, subset, child)
            for child in (left, right)
        )
        / node["cover"]
    )


def shapley_value(
    trees: Sequence[Sequence[Mapping]], row: Mapping, feature: str
) -> float:
    """Compute a feature's Shapley value, summed over trees, by enumerating subsets of each tree's other features."""
    total = 0.0
    for nodes in trees:
        other_features = {node["feature"] for node in nodes} - {None, feature}
        for size in range(len(other_features) + 1):
            for subset in combinations(other_features, size):
                contribution = tree_value(nodes, row, (*subset, feature)) - tree_value(
                    nodes, row, subset
                )
                total += (
                    contribution
                    / math.comb(len(other_features), size)
                    / (len(other_features) + 1)
                )
    return total


def equal_width_bins(values: np.ndarray) -> np.ndarray:
    """Assign values to equal-width bins 0 to 9 between their min and max. Missing values stay NaN."""
    observed = values[~np.isnan(values)]
    if not len(observed) or observed.min() == observed.max():
        return values * 0
    return np.minimum(
        9, np.floor(10 * (values - observed.min()) / (observed.max() - observed.min()))
    )


def chi_square(
    bins_a: np.ndarray, bins_b: np.ndarray
) -> tuple[int, int, int, float | None]:
    """Return the row count, each column's non-empty bin count and Pearson's chi-square, ignoring rows with NaN."""
    valid_mask = ~np.isnan(bins_a + bins_b)
    observed = np.histogram2d(
        bins_a[valid_mask], bins_b[valid_mask], bins=[range(11), range(11)]
    )[0]
    observed = observed[observed.any(axis=1)][:, observed.any(axis=0)]
    if min(observed.shape) < 2:
        return int(valid_mask.sum()), *observed.shape, None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return (
        int(valid_mask.sum()),
        *observed.shape,
        float(((observed - expected) ** 2 / expected).sum()),
    )


def normal_grid_distance(correlation: float, num_rows: int, num_cols: int) -> float:
    """Compute the chi-square divergence from independence of a bivariate normal binned over [-5, 5], by quadrature."""

    def cdf(x: np.ndarray) -> np.ndarray:
        return (1 + _erf(x / math.sqrt(2))) / 2

    x_edges = np.linspace(-5, 5, num_rows + 1)
    y_edges = np.linspace(-5, 5, num_cols + 1)
    strip_edges = np.linspace(
        -5, 5, num_rows * num_cols * math.ceil(20_000 / num_rows / num_cols) + 1
    )
    midpoints = (strip_edges[:-1] + strip_edges[1:]) / 2
    conditional_stddev = max(math.sqrt(1 - correlation**2), 1e-12)
    p_y_given_x = np.diff(
        cdf((y_edges - correlation * midpoints[:, None]) / conditional_stddev)
    )
    p_joint = (
        (np.diff(cdf(strip_edges))[:, None] * p_y_given_x)
        .reshape(num_rows, -1, num_cols)
        .sum(axis=1)
    )
    p_independent = np.outer(np.diff(cdf(x_edges)), np.diff(cdf(y_edges)))
    return float(((p_joint - p_independent) ** 2 / p_independent).sum())
