"""Scoring and feature attribution with an externally trained tree model imported as a table."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.models import shapley
from leadsieve.models.forest import Forest
from leadsieve.plans.inputs import new_sources, build_historical_features
from leadsieve.sources.schemas import STORED_TREES
from leadsieve.sources.tables import read_table


def _load_forest(spark: SparkSession, folder: str) -> Forest:
    return Forest.from_table(read_table(spark, folder, STORED_TREES))


def score_with_stored_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature rows of incoming orders with the imported trees and predict the paid label."""
    scored = _load_forest(spark, folder).score(new_sources(spark, folder).rows())
    return scored.select(
        "id",
        "teacher_id",
        "contact_result",
        "non_payment_proba",
        "payment_proba",
        "predicted_paid",
    )


def tree_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the imported model's output for each feature row into exact per-feature Shapley values."""
    forest = _load_forest(spark, folder)
    return shapley.feature_contributions(
        build_historical_features(spark, folder), forest, keep=["id", "teacher_id"]
    )


def contribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the imported model's features by mean absolute contribution, with the range of their contributions."""
    forest = _load_forest(spark, folder)
    return shapley.summarize_contributions(
        shapley.explain_rows(build_historical_features(spark, folder), forest),
        forest.features,
    )
