"""Per-group binary classification metrics for scored rows.

The metric functions take rows with a non-null `score` and a 0/1 `fact_of_payment`, and the `group_by` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.arithmetic import ratio_or_zero
from leadsieve.functions.codes import label_from_status
from leadsieve.functions.columns import double_array
from leadsieve.operators.ranking import (
    global_row_number,
    add_running_totals,
    add_group_ranks,
)
from leadsieve.operators.sketches import QUANTILE_ACCURACY, sketch_merge_key
from leadsieve.rules import DECISION_THRESHOLD, LABEL

_QUANTILE_POINTS = 1_000


def label_score_log(score_log: DataFrame) -> DataFrame:
    """Drop score log rows with a null score and derive the label from the order status."""
    return score_log.filter(F.col("score").isNotNull()).withColumn(
        LABEL, label_from_status(F.col("status_id"))
    )


def precision_and_f1() -> list[Column]:
    """Build `precision_paid` and `f1_paid` from the `tp`, `fp` and `fn` columns. A zero denominator yields 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = ratio_or_zero(tp, tp + fp)
    f1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    return [precision.alias("precision_paid"), f1.alias("f1_paid")]


def confusion_counts(
    scored: DataFrame,
    group_by: Sequence[str | Column],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn`, predicting payment when `score > threshold`. Supports streaming DataFrames."""
    paid = F.col(LABEL) == 1
    predicted = F.col("score") > threshold
    return scored.groupBy(*group_by).agg(
        F.count_if(paid & predicted).alias("tp"),
        F.count_if(~paid & predicted).alias("fp"),
        F.count_if(paid & ~predicted).alias("fn"),
        F.count_if(~paid & ~predicted).alias("tn"),
    )


def confusion_cells(
    scored: DataFrame, group_by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix as a `row_count` per (`actual_paid`, `predicted_paid`), including empty cells."""
    unpivot_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual_paid, predicted_paid, row_count)"
    return confusion_counts(scored, group_by, threshold).selectExpr(
        *group_by, unpivot_sql
    )


def class_metrics(
    scored: DataFrame, group_by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support for the unpaid and paid classes."""
    unpivot_sql = "stack(2, 0, tn, tn + fn, tn + fp, 1, tp, tp + fp, tp + fn) AS (class_value, hits, predicted, support)"
    correct = F.col("hits")
    predicted = F.col("predicted")
    support = F.col("support")
    counts = confusion_counts(scored, group_by, threshold).selectExpr(
        *group_by, unpivot_sql
    )
    return counts.select(
        *group_by,
        "class_value",
        ratio_or_zero(correct, predicted).alias("class_precision"),
        ratio_or_zero(correct, support).alias("class_recall"),
        ratio_or_zero(2 * correct, predicted + support).alias("class_f1"),
        support,
    )


def score_histogram(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count `paid` and `unpaid` rows per distinct score, so that tied scores form a single point on each curve."""
    paid = F.col(LABEL) == 1
    return scored.groupBy(*group_by, "score").agg(
        F.count_if(paid).alias("paid"), F.count_if(~paid).alias("unpaid")
    )


def _roc_auc() -> Column:
    """Compute the fraction of correctly ranked (paid, unpaid) pairs, counting ties as half.

    Expects running totals ordered by descending score.
    """
    paid_ranked_higher = F.col("running_paid") - F.col("paid") / 2
    return F.try_divide(
        F.sum(F.col("unpaid") * paid_ranked_higher),
        F.sum("paid").cast("double") * F.sum("unpaid"),
    )


def compute_quality_metrics(
    scored: DataFrame, group_by: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute exact `roc_auc` and `average_precision`, plus the paid class's counts, precision and F1 at the threshold.

    ROC-AUC is null if either class is absent. Average precision is null if there are no paid rows.
    """
    cumulative = add_running_totals(
        score_histogram(scored, group_by),
        group_by,
        [F.desc("score")],
        ["paid", "unpaid"],
    )
    precision_at_score = F.col("running_paid") / (
        F.col("running_paid") + F.col("running_unpaid")
    )
    predicted = (F.col("score") > threshold).cast("int")
    metrics = cumulative.groupBy(*group_by).agg(
        (F.sum("paid") + F.sum("unpaid")).alias("row_count"),
        F.sum("paid").alias("paid_rows"),
        F.sum(F.col("paid") * predicted).alias("tp"),
        F.sum(F.col("unpaid") * predicted).alias("fp"),
        F.sum(F.col("paid") * (1 - predicted)).alias("fn"),
        _roc_auc().alias("roc_auc"),
        F.try_divide(F.sum(F.col("paid") * precision_at_score), F.sum("paid")).alias(
            "average_precision"
        ),
    )
    return metrics.select("*", *precision_and_f1())


def rank_by_roc_auc(metrics: DataFrame, name_col: str) -> DataFrame:
    """Add each model or scorer's rank as `place`: by descending ROC-AUC, nulls last, ties broken by `name_col`."""
    return metrics.withColumn(
        "place", global_row_number(F.desc_nulls_last("roc_auc"), name_col)
    )


def roc_points(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the ROC curve: the origin as `point_number` 0, then each distinct score as a `threshold`, descending."""
    cumulative = add_group_ranks(
        score_histogram(scored, group_by),
        group_by,
        [F.desc("score")],
        ["paid", "unpaid"],
    )
    point = "named_struct('point_number', place, 'threshold', score, 'tp', running_paid, 'fp', running_unpaid)"
    origin = "named_struct('point_number', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    points = cumulative.selectExpr(
        "*", f"inline(IF(place = 1, array({origin}, {point}), array({point})))"
    )
    return points.select(
        *group_by,
        "point_number",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "total_paid").alias("tpr"),
        F.try_divide("fp", "total_unpaid").alias("fpr"),
    )


def estimate_roc_auc(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute a `roc_auc_estimate` accurate to within 0.002, plus exact `paid_rows` and `unpaid_rows`.

    Runs in one pass without shuffling raw scores. Each class is approximated by 1,000 evenly spaced quantiles, giving
    a rank error of at most 0.0005 plus the error of the quantile sketch, regardless of the score distribution.
    """
    midpoints = double_array(
        (index + 0.5) / _QUANTILE_POINTS for index in range(_QUANTILE_POINTS)
    )
    sketches = scored.groupBy(*group_by, LABEL, sketch_merge_key()).agg(
        F.count("*").alias("rows"),
        F.percentile_approx("score", midpoints, QUANTILE_ACCURACY).alias("points"),
    )
    # Weight each quantile by its sketch's full row count. This scales both classes equally and keeps the sums integral.
    histogram = (
        sketches.select("*", F.explode("points").alias("score"))
        .groupBy(*group_by, "score")
        .agg(
            F.sum(F.col("rows") * F.col(LABEL)).alias("paid"),
            F.sum(F.col("rows") * (1 - F.col(LABEL))).alias("unpaid"),
        )
    )
    cumulative = histogram.withColumn(
        "running_paid",
        F.sum("paid").over(Window.partitionBy(*group_by).orderBy(F.desc("score"))),
    )
    return cumulative.groupBy(*group_by).agg(
        F.expr(f"sum(paid) DIV {_QUANTILE_POINTS} AS paid_rows"),
        F.expr(f"sum(unpaid) DIV {_QUANTILE_POINTS} AS unpaid_rows"),
        _roc_auc().alias("roc_auc_estimate"),
    )
