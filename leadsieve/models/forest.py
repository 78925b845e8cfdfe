"""Additive tree ensembles, stored as tables and evaluated as Spark expressions.

A tree table has one row per tree, with a `tree_id` and its `nodes`, root first. A split node has a `feature`, a
`threshold` and the indices of its children; a leaf has a `leaf_value` in log-odds; `cover` is a node's weight. A row
goes left when its value is null or at most the threshold, and its margin is the sum of the leaf values it reaches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.codes import predict_label
from leadsieve.functions.columns import double_literal, quoted

# The entire model is sent to every task, so its size is checked before it is collected.
MOST_NODES = 1_000_000


class Node(NamedTuple):
    """A decision tree node, either a split or a leaf."""

    feature: str | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: int


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, ordered by tree id."""

    trees: Sequence[Sequence[Node]]

    @classmethod
    def from_table(cls, trees_df: DataFrame) -> "Forest":
        """Load an ensemble from a tree table."""
        node_count = trees_df.agg(F.sum(F.size("nodes"))).first()[0] or 0
        if node_count > MOST_NODES:
            raise ValueError(
                f"The model has {node_count} nodes; at most {MOST_NODES} can be sent to every task"
            )
        rows = sorted(
            trees_df.select("tree_id", "nodes").collect(), key=lambda row: row.tree_id
        )
        return cls([[Node(**node.asDict()) for node in row.nodes] for row in rows])

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used in at least one split."""
        return sorted(
            {
                node.feature
                for tree in self.trees
                for node in tree
                if node.feature is not None
            }
        )

    def require_features(self, rows: DataFrame) -> None:
        """Raise ValueError if `rows` is missing any feature used by the model."""
        missing_features = sorted(set(self.features) - set(rows.columns))
        if missing_features:
            raise ValueError(
                f"The model tests the feature(s) {', '.join(missing_features)}, which the rows lack"
            )

    def margin_sql(self) -> str:
        """Return a single SQL expression for the model's output in log-odds."""
        leaves_sql = ", ".join(_leaf_sql(tree, tree[0]) for tree in self.trees) or "0D"
        # A chain of additions would be compiled into one Java method, too long for the JVM to optimize.
        return f"aggregate(array({leaves_sql}), 0D, (margin, leaf) -> margin + leaf)"

    def margin(self) -> Column:
        """Return `margin_sql` as a Column."""
        return F.expr(self.margin_sql())

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the `non_payment_proba`, `payment_proba` and `predicted_paid` columns."""
        self.require_features(rows)
        scored_df = rows.withColumn("payment_proba", 1 / (1 + F.exp(-self.margin())))
        proba = F.col("payment_proba")
        return scored_df.withColumns(
            {"non_payment_proba": 1 - proba, "predicted_paid": predict_label(proba)}
        )


def _leaf_sql(tree: Sequence[Node], node: Node) -> str:
    if node.feature is None:
        return double_literal(node.leaf_value)
    left = _leaf_sql(tree, tree[node.left_child])
    right = _leaf_sql(tree, tree[node.right_child])
    return f"CASE WHEN {quoted(node.feature)} > {double_literal(node.threshold)} THEN {right} ELSE {left} END"
