"""Single-pass approximate statistics for tables too large to shuffle. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import per_column_structs, quoted
from leadsieve.operators.histograms import QUARTILES
from leadsieve.operators.stacking import unpivot_by_type
from leadsieve.operators.unions import union_all
from leadsieve.sources.literals import create_literal_df

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2**14 registers give a distinct count a standard error of 0.8%.
_REGISTER_BITS = 14

_SKETCHES_PER_MERGE = 512


def sketch_merge_key() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from each of a million scan tasks."""
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group")


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return the exact `filled_count` and a HyperLogLog `distinct_estimate` of each column's non-null values."""
    hashes_df = union_all(
        values_df.withColumn("value", F.xxhash64("value"))
        for values_df in unpivot_by_type(rows)
    )
    partial_df = hashes_df.groupBy("position", sketch_merge_key()).agg(
        F.count("*").alias("filled"),
        F.hll_sketch_agg("value", _REGISTER_BITS).alias("sketch"),
    )
    estimates_df = partial_df.groupBy("position").agg(
        F.sum("filled").alias("filled_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    column_names_df = create_literal_df(
        rows.sparkSession, enumerate(rows.columns), "position int, column_name string"
    )
    return (
        column_names_df.join(estimates_df, "position", "left")
        .drop("position")
        .fillna(0)
    )


def estimate_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of each column's non-null values."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    column_stats = per_column_structs(
        columns,
        value_count="count({0})",
        min_value="CAST(min({0}) AS DOUBLE)",
        quartiles=f"percentile_approx(CAST({{0}} AS DOUBLE), array({probabilities}), {QUANTILE_ACCURACY})",
        max_value="CAST(max({0}) AS DOUBLE)",
    )
    summary_df = rows.agg(column_stats.alias("measures")).select(F.inline("measures"))
    quartile_cols = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary_df.select(
        "column_name", "value_count", "min_value", *quartile_cols, "max_value"
    )


def frequent_values(rows: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values making up at least `min_fraction` of a column's non-null values, with `count_estimate` and `total`.

    The sketch's error is under a quarter of `min_fraction`, and the cutoff is three quarters of it. Every value that
    reaches `min_fraction` is therefore returned, and none that is below half of it.
    """
    max_items_tracked = int(16 / min_fraction)
    sketch = F.expr(
        f"approx_top_k_accumulate({quoted(column)}, {max_items_tracked})"
    ).alias("sketch")
    partial_df = (
        rows.dropna(subset=column)
        .groupBy(sketch_merge_key())
        .agg(F.count("*").alias("rows"), sketch)
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k_df = merged_df.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_fraction)})")),
        "total",
    )
    return top_k_df.filter(F.col("count") >= 0.75 * min_fraction * F.col("total")).toDF(
        column, "count_estimate", "total"
    )
