"""Utilities for fitted gradient-boosted models: tree extraction, staged evaluation and truncation."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.functions.columns import double_array, name_at
from leadsieve.models.encoding import VECTOR_COL, input_columns, vector_values
from leadsieve.models.forest import Forest, Node
from leadsieve.operators.score_arrays import ranking_metrics_by_position
from leadsieve.sources.filesystem import join_path
from leadsieve.sources.scratch import new_scratch_path


def build_tree_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Export the model's trees as a tree table over its encoded inputs, using training row counts as cover."""
    booster = model.stages[-1]
    model_path = new_scratch_path(spark, "trees")
    booster.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(join_path(model_path, "data")).select(
        F.col("treeID").alias("tree_id"), "nodeData.*"
    )

    is_split = F.col("leftChild") >= 0
    # Spark's margin is half the log-odds.
    log_odds = (
        2 * double_array(booster.treeWeights)[F.col("tree_id")] * F.col("prediction")
    )
    node = F.struct(
        F.when(is_split, name_at(input_columns(model), "split.featureIndex")).alias(
            "feature"
        ),
        F.when(is_split, F.col("split.leftCategoriesOrThreshold")[0]).alias(
            "threshold"
        ),
        F.when(is_split, F.col("leftChild")).alias("left_child"),
        F.when(is_split, F.col("rightChild")).alias("right_child"),
        F.when(~is_split, log_odds).alias("leaf_value"),
        F.col("impurityStats")[0].cast("bigint").alias("cover"),
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))
    return nodes_df.groupBy("tree_id").agg(sorted_nodes["node"].alias("nodes"))


def compute_staged_metrics(model: PipelineModel, vectors_df: DataFrame) -> DataFrame:
    """Compute `roc_auc` and `average_precision` on labelled vectors after each boosting iteration (`tree_count`)."""
    forest = Forest.from_table(build_tree_table(vectors_df.sparkSession, model))
    margins_fn = partial(_staged_margins, forest.trees, input_columns(model))
    metrics_df = ranking_metrics_by_position(
        vectors_df, vector_values(vectors_df), stages=margins_fn
    )
    return metrics_df.select(
        (F.col("position") + 1).alias("tree_count"), "roc_auc", "average_precision"
    )


def find_best_tree_count(model: PipelineModel, vectors_df: DataFrame) -> int:
    """Return the smallest tree count that maximizes ROC-AUC, or the total tree count if a class is missing."""
    best = (
        compute_staged_metrics(model, vectors_df)
        .dropna(subset="roc_auc")
        .orderBy(F.desc("roc_auc"), "tree_count")
        .first()
    )
    return best.tree_count if best else model.stages[-1].getNumTrees


def truncate_ensemble(model: PipelineModel, num_trees: int) -> PipelineModel:
    """Keep only the first `num_trees` trees. PySpark has no API for this, and refitting would double the cost."""
    *encoding_stages, booster = model.stages
    java_model = booster._java_obj
    truncated_model = booster._new_java_obj(
        "org.apache.spark.ml.classification.GBTClassificationModel",
        booster.uid,
        java_model.trees()[:num_trees],
        java_model.treeWeights()[:num_trees],
        booster.numFeatures,
        booster.numClasses,
    )
    return PipelineModel(
        [
            *encoding_stages,
            GBTClassificationModel(truncated_model).setFeaturesCol(VECTOR_COL),
        ]
    )


def _staged_margins(
    trees: Sequence[Sequence[Node]], features: Sequence[str], inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cumulative margins after each tree. `inputs` has shape (n_features, n_samples)."""
    columns = dict(zip(features, inputs))
    margins = np.zeros(inputs.shape[1])
    for tree in trees:
        margins = margins + np.array([node.leaf_value for node in tree], float).take(
            _find_leaf_indices(tree, columns)
        )
        yield margins


def _find_leaf_indices(
    tree: Sequence[Node], columns: dict[str, np.ndarray], node_index: int = 0
) -> np.ndarray:
    """Return the leaf index each row reaches from `node_index`, using branchless selection on small integer types."""
    node = tree[node_index]
    if node.feature is None:
        return np.min_scalar_type(-len(tree)).type(node_index)
    left, right = (
        _find_leaf_indices(tree, columns, child)
        for child in (node.left_child, node.right_child)
    )
    return left + (columns[node.feature] > node.threshold) * (right - left)
