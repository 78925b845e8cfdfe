"""Frequency tables for numeric columns of any cardinality, and exact statistics derived from them.

Spark's `percentile` collects a column's distinct values in a single task. Here they stay distributed: cumulative
counts over the histogram give the positions that each value occupies in the sorted column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from leadsieve.functions.arithmetic import percent
from leadsieve.functions.columns import name_at
from leadsieve.operators.ranking import add_running_totals, add_group_ranks
from leadsieve.operators.stacking import stack_numbers

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_histogram(
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Return the `row_count` per `column_name` and `value`. Null is always included, so every column appears.

    Rows are weighted by `weight_col` if given, and otherwise count once.
    """
    counts = (
        stack_numbers(df, columns, weight_col, value_type)
        .groupBy("position", "value")
        .sum("weight")
    )
    return counts.select(
        name_at(columns).alias("column_name"),
        "value",
        F.col("sum(weight)").alias("row_count"),
    )


def rank_values(histogram: DataFrame) -> DataFrame:
    """Return the non-null values with their `frequency_rank` within each column, breaking ties by ascending value."""
    ranked = add_group_ranks(
        histogram.dropna(subset="value"),
        _grouping_keys(histogram),
        [F.desc("row_count"), "value"],
    )
    return ranked.withColumnRenamed("place", "frequency_rank").drop("group_size")


def value_shares(histogram: DataFrame) -> DataFrame:
    """Return the non-null values with their `share_percent` of the column's non-null count."""
    keys = _grouping_keys(histogram)
    non_null = histogram.dropna(subset="value")
    total_per_column = non_null.groupBy(*keys).agg(F.sum("row_count").alias("total"))
    with_totals = non_null.join(F.broadcast(total_per_column), keys)
    return with_totals.select(
        *histogram.columns,
        percent(F.col("row_count"), F.col("total")).alias("share_percent"),
    )


def five_number_summary(histogram: DataFrame) -> DataFrame:
    """Compute the count, min, max and linearly interpolated quartiles of each column's non-null values."""
    quartiles = (
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    )
    return (
        _with_cumulative_weights(histogram)
        .groupBy(*_grouping_keys(histogram))
        .agg(
            F.sum("weight").alias("value_count"),
            F.min("value").alias("min_value"),
            *quartiles,
            F.max("value").alias("max_value"),
        )
    )


def describe(histogram: DataFrame) -> DataFrame:
    """Compute each column's `five_number_summary`, mean and sample standard deviation."""
    count = F.sum("weight")
    # Centre on the median to keep the sum of squares numerically stable for large values with low variance.
    offset = F.col("value") - F.col("q2")
    mean_offset = F.try_divide(F.sum(offset * F.col("weight")), count)
    sum_of_squares = (
        F.sum(offset * offset * F.col("weight")) - count * mean_offset * mean_offset
    )
    summary = _group_with_quartiles(histogram).agg(
        count.alias("value_count"),
        (F.col("q2") + mean_offset).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stat_columns = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return summary.select(*_grouping_keys(histogram), *stat_columns)


def box_plot_statistics(histogram: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts, with fences `iqr_multiplier` * IQR below Q1 and above Q3."""
    value = F.col("value")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    lower_fence = F.col("q1") - margin
    upper_fence = F.col("q3") + margin
    inlier = F.when(value.between(lower_fence, upper_fence), value)
    return _group_with_quartiles(histogram).agg(
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        F.sum(F.when(value < lower_fence, F.col("weight")).otherwise(0)).alias(
            "low_outliers"
        ),
        F.sum(F.when(value > upper_fence, F.col("weight")).otherwise(0)).alias(
            "high_outliers"
        ),
    )


def _grouping_keys(histogram: DataFrame) -> list[str]:
    """Return the histogram's grouping columns: `column_name`, plus the table if it covers several."""
    return [name for name in histogram.columns if name not in ("value", "row_count")]


def _with_cumulative_weights(histogram: DataFrame) -> DataFrame:
    """Return each value with its `weight` (0 for null) and the inclusive cumulative sum `running_weight`."""
    keys = _grouping_keys(histogram)
    weighted = histogram.selectExpr(
        *keys, "value", "nvl2(value, row_count, 0) AS weight"
    )
    return add_running_totals(weighted, keys, ["value"], ["weight"])


def _quantile(probability: float) -> Column:
    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_weight") > index, F.col("value")))

    position = (F.col("total_weight") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _group_with_quartiles(histogram: DataFrame) -> GroupedData:
    """Join each column's quartiles onto the output of `_with_cumulative_weights` and group by column."""
    keys = _grouping_keys(histogram)
    cumulative = _with_cumulative_weights(histogram)
    quartiles_per_column = cumulative.groupBy(*keys).agg(
        *(_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    return cumulative.join(F.broadcast(quartiles_per_column), keys).groupBy(
        *keys, *QUARTILES
    )
