"""Exact SHAP values for tree ensembles (path-dependent TreeSHAP; Lundberg, Erion and Lee 2018, arXiv:1802.03888).

A tree's output is a weighted sum of its leaf values. Each weight is a product with one factor per feature on the leaf's
path. For a known feature, the factor is 1 if the row satisfies the path's conditions on it and 0 otherwise; for an
unknown feature, it is the fraction of cover that follows the path. A leaf's SHAP values therefore depend only on the
row's decisions at the splits on that path. For groups of adjacent leaves, they are precomputed for every decision
pattern, so explaining a row only takes table lookups.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import name_at, value_array
from leadsieve.models.forest import Forest
from leadsieve.operators.ranking import global_row_number

# Each split decision takes one bit, and a lookup table's bitmask must fit in one byte.
_MAX_SPLITS_PER_TABLE = 8

# A (feature, threshold) pair. Rows with a value above the threshold go right.
_Split = tuple[str, float]


class _PathEdge(NamedTuple):
    """An edge on a root-to-leaf path: its split, its direction and its fraction of the parent's cover."""

    split: _Split
    goes_right: bool
    share: float


class _Leaf(NamedTuple):
    value: float
    path: tuple[_PathEdge, ...]


def compute_base_value(forest: Forest) -> float:
    """Return the model's expected output: the sum of each tree's cover-weighted mean leaf value."""
    return math.fsum(
        leaf.value * math.prod(edge.share for edge in leaf.path)
        for leaf in _iter_leaves(forest)
    )


def shap_values_column(
    forest: Forest, features: Sequence[str], feature_values: Column
) -> Column:
    """Return an array column of SHAP values, given an array of values in `features` order. Null values are allowed."""
    lookup_tables, deep_leaves = [], []
    for splits, leaves in _iter_leaf_groups(
        leaf for leaf in _iter_leaves(forest) if leaf.path
    ):
        if len(splits) > _MAX_SPLITS_PER_TABLE:
            deep_leaves += leaves
        else:
            patterns = {
                split: (np.arange(2 ** len(splits)) >> bit & 1) == 1
                for bit, split in enumerate(splits)
            }
            lookup_tables.append((splits, _compute_shapley_values(leaves, patterns)))

    @F.arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        matrix = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), len(features))
            .T.copy()
        )
        shap_values = np.zeros_like(matrix)
        columns = dict(zip(features, matrix))
        shap_by_feature = dict(zip(features, shap_values))
        for splits, lookup_table in lookup_tables:
            bitmask = np.zeros(len(batch), np.uint8)
            for feature, threshold in reversed(splits):
                # Nulls were converted to NaN, which compares false against any threshold and so goes left.
                bitmask += bitmask + (columns[feature] > threshold).view(np.uint8)
            bitmask = bitmask.astype(np.intp)
            for feature, shap_by_bitmask in lookup_table.items():
                shap_by_feature[feature] += shap_by_bitmask.take(bitmask)
        for leaf in deep_leaves:
            decisions = {
                (feature, threshold): columns[feature] > threshold
                for (feature, threshold), _, _ in leaf.path
            }
            for feature, contribution in _compute_shapley_values(
                [leaf], decisions
            ).items():
                shap_by_feature[feature] += contribution
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(features), shap_values.T.ravel()
        )

    return explain(feature_values)


def explain_rows(df: DataFrame, forest: Forest, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns plus arrays of the forest's feature `values` and their SHAP `contributions`."""
    forest.require_features(df)
    values_df = df.select(*keep, value_array(forest.features).alias("values"))
    return values_df.withColumn(
        "contributions", shap_values_column(forest, forest.features, F.col("values"))
    )


def feature_contributions(
    df: DataFrame, forest: Forest, keep: Sequence[str] = ()
) -> DataFrame:
    """Return SHAP values in long format, with one row per input row and model `feature`.

    Each row also has the `keep` columns, `feature_value`, `contribution` and `base_value`.
    """
    return _explode_contributions(explain_rows(df, forest, keep)).select(
        *keep,
        name_at(forest.features).alias("feature"),
        F.col("values")[F.col("position")].alias("feature_value"),
        "contribution",
        F.lit(compute_base_value(forest)).alias("base_value"),
    )


def summarize_contributions(
    explained_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean absolute, mean, min and max contribution per `feature`, ranked by mean absolute contribution."""
    summary_df = (
        _explode_contributions(explained_df)
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )
    rank = global_row_number(F.desc("mean_abs_contribution"), name_at(features))
    return summary_df.select(
        name_at(features).alias("feature"), rank.alias("place"), *summary_df.columns[1:]
    )


def _explode_contributions(explained_df: DataFrame) -> DataFrame:
    return explained_df.select(
        "*", F.posexplode("contributions").alias("position", "contribution")
    )


def _iter_leaves(forest: Forest) -> Iterator[_Leaf]:
    """Yield all leaves in depth-first order, so that leaves with a long common path prefix are adjacent."""
    for tree in forest.trees:
        stack = [(tree[0], ())]
        while stack:
            node, path = stack.pop()
            if node.feature is None:
                yield _Leaf(node.leaf_value, path)
                continue
            for goes_right, child in (
                (False, tree[node.left_child]),
                (True, tree[node.right_child]),
            ):
                edge = _PathEdge(
                    (node.feature, node.threshold), goes_right, child.cover / node.cover
                )
                stack.append((child, (*path, edge)))


def _iter_leaf_groups(
    leaves: Iterable[_Leaf],
) -> Iterator[tuple[list[_Split], list[_Leaf]]]:
    """Greedily group consecutive leaves up to the split limit of one lookup table, yielding (splits, leaves).

    A leaf that exceeds the limit by itself forms its own group.
    """
    splits, group = set(), []
    for leaf in leaves:
        leaf_splits = {edge.split for edge in leaf.path}
        if group and len(splits | leaf_splits) > _MAX_SPLITS_PER_TABLE:
            yield sorted(splits), group
            splits, group = set(), []
        splits |= leaf_splits
        group.append(leaf)
    if group:
        yield sorted(splits), group


def _compute_shapley_values(
    leaves: Sequence[_Leaf], goes_right: Mapping[_Split, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute per-feature Shapley values summed over `leaves`, given each sample's decision at every split.

    A Shapley value is the integral over t from 0 to 1 of the feature's marginal contribution when each other feature is
    known with probability t (Owen 1972). That is a polynomial in t, which Gauss-Legendre quadrature integrates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss(
        (max(len(leaf.path) for leaf in leaves) + 1) // 2
    )
    shap_by_feature = defaultdict(float)
    for leaf in leaves:
        follows_path, cover_fractions = {}, {}
        for edge in leaf.path:
            feature = edge.split[0]
            follows_path[feature] = follows_path.get(feature, True) & (
                goes_right[edge.split] == edge.goes_right
            )
            cover_fractions[feature] = cover_fractions.get(feature, 1.0) * edge.share
        unknown_factors = np.array(list(cover_fractions.values()))[:, None]
        deltas = np.array(list(follows_path.values())) - unknown_factors
        factors = unknown_factors + deltas * (points[:, None, None] + 1) / 2
        integrals = np.tensordot(
            weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
        )
        for feature, contribution in zip(follows_path, leaf.value * deltas * integrals):
            shap_by_feature[feature] += contribution
    return dict(shap_by_feature)
