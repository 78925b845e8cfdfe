"""Feature table summaries, computed from the weighted sources to avoid materializing the wide table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.columns import name_at
from leadsieve.operators.association import (
    DEFAULT_BINS,
    NULL_BIN,
    chi2_from_bins,
    fit_bins,
)
from leadsieve.operators.features import WEIGHT_COL, FeatureSources
from leadsieve.operators.histograms import value_histogram
from leadsieve.operators.joins import lookup
from leadsieve.operators.profile import aggregate_columns
from leadsieve.operators.ranking import add_running_totals
from leadsieve.operators.scaling import feature_statistics
from leadsieve.operators.stacking import stack_numbers
from leadsieve.operators.unions import union_all
from leadsieve.rules import LABEL, NUMERIC_ORDER_FEATURES, TEACHER_FEATURES
from leadsieve.sources.scratch import stored


def _numeric_feature_sources(
    sources: FeatureSources,
) -> list[tuple[DataFrame, tuple[str, ...]]]:
    return [
        (sources.weighted_orders, NUMERIC_ORDER_FEATURES),
        (sources.weighted_teachers, TEACHER_FEATURES),
    ]


def compute_statistics(sources: FeatureSources) -> DataFrame:
    """Compute `feature_statistics` for all numeric features."""
    return union_all(
        feature_statistics(df, columns, WEIGHT_COL)
        for df, columns in _numeric_feature_sources(sources)
    )


def compute_histogram(sources: FeatureSources) -> DataFrame:
    """Compute the `value_histogram` of all numeric features."""
    return union_all(
        value_histogram(df, columns, WEIGHT_COL)
        for df, columns in _numeric_feature_sources(sources)
    )


def compute_drift(baseline: FeatureSources, current: FeatureSources) -> DataFrame:
    """Compute drift metrics for each numeric `feature` between the baseline and current data.

    Returns the non-null count and null rate of each dataset, the `ks_distance`, and the number of current values
    outside the baseline range (`outside_values`).

    The Kolmogorov-Smirnov distance is exact: it is evaluated at every distinct value using cumulative counts.
    """
    unpivoted = union_all(
        stack_numbers(df, columns, WEIGHT_COL).select(
            name_at(columns).alias("feature"), "value", F.expr(f"weight {side}")
        )
        for side, sources in (("past", baseline), ("new", current))
        for df, columns in _numeric_feature_sources(sources)
    )
    counts = unpivoted.groupBy("feature", "value").agg(
        *(
            F.expr(f"coalesce(sum({side}), 0) AS {side}_rows")
            for side in ("past", "new")
        )
    )
    non_null_counts = stored(counts).selectExpr(
        "*", "nvl2(value, past_rows, 0) AS past", "nvl2(value, new_rows, 0) AS new"
    )
    cdf_diff = (
        "abs(try_divide(running_past, total_past) - try_divide(running_new, total_new))"
    )
    is_out_of_range = "running_past = 0 OR running_past - past = total_past"
    return (
        add_running_totals(non_null_counts, ["feature"], ["value"], ["past", "new"])
        .groupBy("feature")
        .agg(
            F.expr("sum(past) AS past_values"),
            F.expr("sum(new) AS new_values"),
            F.expr(
                "try_divide(sum(past_rows - past), sum(past_rows)) AS past_missing_share"
            ),
            F.expr(
                "try_divide(sum(new_rows - new), sum(new_rows)) AS new_missing_share"
            ),
            F.expr(f"max({cdf_diff}) AS ks_distance"),
            F.expr(
                f"nvl2(max({cdf_diff}), sum(if({is_out_of_range}, new, 0)), NULL) AS outside_values"
            ),
        )
    )


def count_nulls(sources: FeatureSources) -> DataFrame:
    """Return the `null_count` and `row_count` of each column, before missing contact notes are filled.

    An order with no available teacher counts as one row.
    """
    orders = sources.weighted_orders.withColumn(
        WEIGHT_COL, F.greatest(WEIGHT_COL, F.lit(1))
    )
    weighted_dfs = [
        orders,
        sources.weighted_teachers,
        sources.weighted_links.select("contact_result", WEIGHT_COL),
    ]
    count_sql = f"coalesce(sum(nvl2({{0}}, {WEIGHT_COL}, 0)), 0)"
    non_null_counts = union_all(
        aggregate_columns(df, df.drop(WEIGHT_COL).columns, filled=count_sql)
        for df in weighted_dfs
    )
    # The id is never null, so the maximum is the row count. The unpartitioned window only has one row per column.
    row_count = F.max("filled").over(Window.partitionBy())
    return non_null_counts.select(
        "column_name",
        (row_count - F.col("filled")).alias("null_count"),
        row_count.alias("row_count"),
    )


def chi2_matrix(sources: FeatureSources, num_bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute the pairwise chi-square statistics of the numeric features and the label.

    Orders and teachers are each binned once, using the min and max of those that appear in the feature table.
    Only the bin indices are carried through the joins.
    """
    order_columns = (*NUMERIC_ORDER_FEATURES, LABEL)
    orders = stored(sources.orders.selectExpr("id", *order_columns))
    teachers = sources.teachers.withColumnRenamed("id", "teacher_id")
    pairs = stored(
        replace(sources, orders=orders, order_ids=orders).weighted_links.select(
            "id", "teacher_id"
        )
    )

    matched_orders = lookup(orders, pairs.select("id").distinct(), ["id"], "left_semi")
    matched_teachers = teachers.join(
        pairs.select("teacher_id").distinct(), "teacher_id", "left_semi"
    )
    order_bins = orders.select(
        "id", fit_bins(matched_orders, order_columns, num_bins).alias("of_order")
    )
    teacher_bins = teachers.select(
        "teacher_id",
        fit_bins(matched_teachers, TEACHER_FEATURES, num_bins).alias("of_teacher"),
    )

    joined = lookup(pairs, order_bins, ["id"], "inner", table_keys=orders)
    joined = lookup(joined, teacher_bins, ["teacher_id"], row_keys=pairs)
    null_teacher_bins = F.lit(bytes([NULL_BIN] * len(TEACHER_FEATURES)))
    row_bins = joined.select(
        F.concat("of_order", F.coalesce("of_teacher", null_teacher_bins)).alias("bins")
    )
    return chi2_from_bins(row_bins, (*order_columns, *TEACHER_FEATURES), num_bins)
