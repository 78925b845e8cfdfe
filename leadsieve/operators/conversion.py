"""Order conversion rates (`paid_share`) by any grouping. Orders are deduplicated within each group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import per_column_structs
from leadsieve.functions.text import distinct_words
from leadsieve.operators.features import FeatureSources, filter_available_links
from leadsieve.operators.joins import lookup, split_skewed_rows
from leadsieve.operators.unions import union_all, union_with_source
from leadsieve.rules import LABEL
from leadsieve.session import compute_task_count
from leadsieve.sources.scratch import stored

# Each task holds all of its (order, word) pairs, which takes far more memory than the compressed text size suggests.
_CHARACTERS_PER_TASK = 4_000_000


def _paid_share_aggregates() -> list[Column]:
    """Return the conversion aggregate expressions. They assume one row per order in each group."""
    return [
        F.count("*").alias("order_count"),
        F.sum(LABEL).alias("paid_orders"),
        F.avg(LABEL).alias("paid_share"),
    ]


def compute_paid_shares(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `order_count`, `paid_orders` and `paid_share` for each group."""
    return (
        rows.select(*group_cols, "id", LABEL)
        .distinct()
        .groupBy(*group_cols)
        .agg(*_paid_share_aggregates())
    )


def _with_lift(shares_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `lift`, the ratio of each group's paid share to the overall paid share of `orders`."""
    overall_share = orders.select("id", LABEL).distinct().agg(F.avg(LABEL)).scalar()
    return shares_df.withColumn("lift", F.try_divide("paid_share", overall_share))


def segment_conversion(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute paid share and lift per column value. `segment` is the value as a string, or 'missing' for null."""
    segments_df = orders.select(
        "id",
        LABEL,
        F.inline(
            per_column_structs(columns, segment="coalesce(string({0}), 'missing')")
        ),
    )
    return _with_lift(
        compute_paid_shares(segments_df, ["column_name", "segment"]), orders
    )


def word_conversion(sources: FeatureSources) -> DataFrame:
    """Compute paid share and lift for each `word` of each text feature, over the orders in the feature table.

    Purposes are read from the orders and notes from the links, which avoids tokenizing a purpose once per teacher.
    """
    purposes_df = stored(sources.orders.select("id", LABEL, "purpose"))
    served_ids_df = (
        filter_available_links(sources.links).selectExpr("order_id AS id").distinct()
    )
    served_df = lookup(purposes_df, served_ids_df, ["id"], "left_semi")
    notes_df = replace(
        sources, orders=purposes_df.select("id", LABEL).distinct()
    ).offers()

    def aggregate_by_word(rows: DataFrame, column: str) -> DataFrame:
        return (
            _explode_order_words(rows, column)
            .groupBy("word")
            .agg(*_paid_share_aggregates())
        )

    shares_by_column = {
        "purpose": aggregate_by_word(served_df, "purpose"),
        "contact_result": aggregate_by_word(notes_df, "contact_result"),
    }
    return _with_lift(union_with_source(shares_by_column, "column_name"), served_df)


def _explode_order_words(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per order and distinct `word`. Words are shuffled only for skewed orders with very many texts."""
    texts_df = stored(rows.select("id", LABEL, column).distinct())
    num_partitions = compute_task_count(
        rows.sparkSession,
        texts_df.agg(F.sum(F.length(column))).first()[0] or 0,
        _CHARACTERS_PER_TASK,
    )
    non_skewed_df, skewed_df = split_skewed_rows(texts_df, ["id"])
    return union_all(
        df.select(
            "id", LABEL, F.explode(distinct_words(column)).alias("word")
        ).distinct()
        for df in (
            non_skewed_df.repartition(num_partitions, "id"),
            skewed_df.repartition(num_partitions, column),
        )
    )


def teacher_paid_shares(rows: DataFrame, teachers: DataFrame) -> DataFrame:
    """Compute `feature_rows` and paid share per teacher in `rows`. `is_known` flags teachers that have a profile."""
    pairs_df = rows.groupBy("teacher_id", "id", LABEL).count()
    shares_df = pairs_df.groupBy("teacher_id").agg(
        F.sum("count").alias("feature_rows"), *_paid_share_aggregates()
    )
    known_ids_df = (
        teachers.select(F.col("id").alias("teacher_id"))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    joined_df = shares_df.join(known_ids_df, "teacher_id", "left").fillna(
        False, ["is_known"]
    )
    return joined_df.select("teacher_id", "is_known", *shares_df.columns[1:])
