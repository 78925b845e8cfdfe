"""Incrementally update each original order's label as duplicates and status updates arrive, possibly out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators.folding import group_members
from leadsieve.operators.upsert import KeyedTable
from leadsieve.rules import LABEL
from leadsieve.sources.schemas import LESSON_ORDERS
from leadsieve.streaming import batches

_GROUP_SCHEMA = (
    f"id bigint, {LABEL} tinyint, duplicate_orders bigint, has_original boolean"
)


def _merge_group_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id").agg(
        F.max(LABEL).alias(LABEL),
        F.sum("duplicate_orders").alias("duplicate_orders"),
        F.bool_or("has_original").alias("has_original"),
    )


def fold_duplicates_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Upsert each original order's label and duplicate count into the output table as order rows arrive.

    State is one small entry per group member rather than a list per group, so a skewed group is spread across all
    tasks. Groups whose original order has not arrived yet are kept in the table but excluded from the result.
    """
    output, progress = batches.resolve_stream_locations(
        spark, "labels", output, progress
    )
    group_table = KeyedTable(
        spark, output, _GROUP_SCHEMA, "id", _merge_group_aggregates
    )

    orders = group_members(batches.read_table_stream(spark, folder, LESSON_ORDERS))
    members = batches.aggregate_with_new_flag(
        orders, ["order_group", "duplicate_id"], F.bool_or("paid").alias("paid")
    )
    updates = members.select(
        F.col("order_group").alias("id"),
        F.col("paid").cast("tinyint").alias(LABEL),
        (F.col("is_new") & F.col("duplicate_id").isNotNull())
        .cast("bigint")
        .alias("duplicate_orders"),
        F.col("duplicate_id").isNull().alias("has_original"),
    )
    batches.process_available(updates, progress, group_table.merge)
    return group_table.read().filter("has_original").drop("has_original")
