"""Evaluation of the logged scores of historical orders, and of the gains from score-based triage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators import metrics, triage
from leadsieve.operators.calibration import calibrate
from leadsieve.operators.folding import distinct_merged_orders
from leadsieve.operators.joins import lookup
from leadsieve.rules import LABEL
from leadsieve.sources.schemas import LESSON_ORDERS, SCORE_LOG
from leadsieve.sources.tables import read_table

WORKED_PERCENTS = range(5, 55, 5)
CUTOFF_PERCENTS = (5, 25, 50)

_BY_SCORER = ["scorer"]


def _load_scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.label_score_log(read_table(spark, folder, SCORE_LOG))


def _load_scored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per scorer and order, using the maximum score across the order's teachers."""
    by_order = _load_scored_rows(spark, folder).groupBy("scorer", "order_id")
    return by_order.agg(F.max("score").alias("order_score"), F.max(LABEL).alias(LABEL))


def scorer_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the scorers by exact ROC-AUC, with precision and F1 of the paid class."""
    ranked = metrics.rank_by_roc_auc(
        metrics.compute_quality_metrics(_load_scored_rows(spark, folder), _BY_SCORER),
        "scorer",
    )
    return ranked.select(
        "scorer", "place", "row_count", "roc_auc", "precision_paid", "f1_paid"
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's full ROC curve, with one point per distinct score."""
    return metrics.roc_points(_load_scored_rows(spark, folder), _BY_SCORER)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each scorer's rows by true and predicted class."""
    return metrics.confusion_cells(_load_scored_rows(spark, folder), _BY_SCORER)


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall, F1 and support of the unpaid and paid classes for each scorer."""
    return metrics.class_metrics(_load_scored_rows(spark, folder), _BY_SCORER)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scorer's average precision along with the paid share, which is the random baseline."""
    metrics_df = metrics.compute_quality_metrics(
        _load_scored_rows(spark, folder), _BY_SCORER
    )
    return metrics_df.selectExpr(
        "scorer", "average_precision", "paid_rows / row_count AS paid_share"
    )


def metrics_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the logged scores per order source, using the labels after merging duplicate orders."""
    orders = distinct_merged_orders(
        read_table(spark, folder, LESSON_ORDERS), ["source_id"]
    ).dropna(subset="source_id")
    scores = _load_scored_rows(spark, folder).selectExpr(
        "order_id AS id", "scorer", "score"
    )
    metrics_df = metrics.compute_quality_metrics(
        lookup(scores, orders, ["id"], "inner"), ["scorer", "source_id"]
    )
    return metrics_df.select(
        "scorer",
        "source_id",
        "row_count",
        "paid_rows",
        "roc_auc",
        "precision_paid",
        "f1_paid",
    )


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each scorer's ROC-AUC in one pass, for logs with too many distinct scores to sort."""
    return metrics.estimate_roc_auc(_load_scored_rows(spark, folder), _BY_SCORER)


def triage_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each scorer's orders, assigning the top quartile to `priority` and the bottom half to `skip`."""
    return triage.assign_tiers(
        _load_scored_orders(spark, folder).drop(LABEL),
        _BY_SCORER,
        "order_id",
        "order_score",
    )


def triage_gain_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cumulative gains table of payments captured and missed if consultants work the top N% of orders."""
    return triage.gain_table(
        _load_scored_orders(spark, folder),
        _BY_SCORER,
        "order_id",
        "order_score",
        WORKED_PERCENTS,
    )


def triage_cutoffs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score cutoffs for the top 5, 25 and 50 percent of orders, to tier new orders without ranking."""
    return triage.estimate_cutoffs(
        _load_scored_orders(spark, folder), _BY_SCORER, "order_score", CUTOFF_PERCENTS
    )


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each scorer's scores to probabilities with isotonic regression."""
    return calibrate(_load_scored_rows(spark, folder))
