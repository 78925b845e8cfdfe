"""Data quality audits that report how cleaning and joins affect the raw rows."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.arithmetic import percent
from leadsieve.functions.codes import any_flag_set
from leadsieve.operators.joins import lookup
from leadsieve.operators.orders import is_original, order_checks, valid_originals
from leadsieve.operators.repeats import count_by_fingerprint, deduplicate_with_counts
from leadsieve.rules import AVAILABILITY_FLAGS


def find_rejected_rows(orders: DataFrame) -> DataFrame:
    """Return the full rows that cleaning removes, each with the first `reason` that applies.

    Identical rows rejected for the same reason appear once, with their count in `removed_rows`.
    """
    checks = {**order_checks(), "duplicate_order": is_original()}
    first_failure = F.coalesce(
        *(F.when(~condition, reason) for reason, condition in checks.items())
    )
    rejections = F.array(
        F.struct(
            first_failure.alias("reason"), F.lit(1).cast("bigint").alias("removed_rows")
        ),
        F.struct(
            F.lit("repeated_row").alias("reason"),
            (F.col("copies") - 1).alias("removed_rows"),
        ),
    )
    checked_df = (
        deduplicate_with_counts(orders).select("*", F.inline(rejections)).drop("copies")
    )
    return checked_df.filter(F.col("reason").isNotNull() & (F.col("removed_rows") > 0))


def _compute_retention(
    distinct_rows: DataFrame, filters: dict[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Count the raw rows, distinct rows and rows remaining after each successive filter in a single aggregation.

    `weight` is the number of distinct rows that each input row represents.
    """

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

    counts = {
        "raw": F.coalesce(F.sum("copies"), F.lit(0)),
        "distinct": count_where(F.lit(True)),
    }
    counts |= {
        stage: count_where(condition)
        for stage, condition in zip(filters, accumulate(filters.values(), and_))
    }
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_number).alias("stage_number"),
            count.alias("row_count"),
            percent(count, counts["raw"]).alias("percent_left"),
        )
        for stage_number, (stage, count) in enumerate(counts.items(), 1)
    ]
    return distinct_rows.agg(F.array(*stages).alias("stages")).select(
        F.inline("stages")
    )


def order_retention(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of order rows remaining after each cleaning stage."""
    checks = order_checks()
    filters = {
        "valid_status": checks["invalid_status"],
        "valid_subject": checks["invalid_subject"],
        "not_excluded": checks["additional_status"],
        "originals": is_original(),
    }
    checked_df = count_by_fingerprint(
        orders, *(condition.alias(stage) for stage, condition in filters.items())
    )
    return _compute_retention(checked_df, {stage: F.col(stage) for stage in filters})


def link_retention(links: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the count and percentage of link rows remaining after each cleaning stage and the join to orders."""
    valid_ids_df = (
        valid_originals(orders)
        .selectExpr("id AS order_id")
        .distinct()
        .withColumn("kept", F.lit(True))
    )
    checked_df = count_by_fingerprint(
        links, "order_id", any_flag_set(AVAILABILITY_FLAGS).alias("available")
    )
    # Pre-aggregate to at most two rows per order, so the join key cannot be skewed.
    per_order_df = checked_df.groupBy("order_id", "available").agg(
        F.sum("copies").alias("copies"), F.expr("count(*) links")
    )
    joined_df = lookup(per_order_df, valid_ids_df, ["order_id"], row_keys={})
    return _compute_retention(
        joined_df,
        {"available": F.col("available"), "matched": F.col("kept").isNotNull()},
        F.col("links"),
    )


def find_unserved_orders(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Return orders with no available teacher, adding `linked_teachers` and `reason`. Expects one row per order id."""
    # Teacher counts are only needed when none is available, so an order's available links collapse into one row.
    unavailable_teacher = F.when(
        ~any_flag_set(AVAILABILITY_FLAGS), F.col("teacher_id")
    ).alias("teacher_id")
    pairs_df = links.select(
        F.col("order_id").alias("id"), unavailable_teacher
    ).distinct()
    availability_df = pairs_df.groupBy("id").agg(
        F.count("teacher_id").alias("teachers"),
        F.bool_or(F.isnull("teacher_id")).alias("available"),
    )
    unserved_df = orders.join(availability_df, "id", "left").filter(
        ~F.col("available").eqNullSafe(True)
    )
    return unserved_df.select(
        *orders.columns,
        F.coalesce("teachers", F.lit(0)).alias("linked_teachers"),
        F.when(F.col("teachers").isNull(), "no_link")
        .otherwise("none_available")
        .alias("reason"),
    )


def link_statistics(
    links: DataFrame, teacher_ids: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Return a single-row summary of a link table: row counts, orphaned foreign keys and maximum fan-out.

    Links are aggregated to one row per teacher and one per order before being joined to the reference ids.
    """
    pairs_df = links.groupBy("teacher_id", "order_id").agg(F.count("*").alias("copies"))

    def aggregate_by_key(key: str, ids_df: DataFrame) -> DataFrame:
        known_ids_df = ids_df.toDF(key).distinct().withColumn("known", F.lit(True))
        counts_df = pairs_df.groupBy(key).agg(
            F.sum("copies").alias("rows"), F.count("*").alias("partners")
        )
        return counts_df.join(known_ids_df, key, "left").withColumn(
            "unknown_rows", F.when(F.col("known").isNull(), F.col("rows"))
        )

    per_teacher_df = aggregate_by_key("teacher_id", teacher_ids).selectExpr(
        "rows", "partners AS orders", "unknown_rows AS of_teacher"
    )
    per_order_df = aggregate_by_key("order_id", order_ids).selectExpr(
        "partners AS teachers", "unknown_rows AS of_order"
    )
    totals_df = per_teacher_df.unionByName(per_order_df, allowMissingColumns=True).agg(
        F.sum("rows").alias("row_count"),
        F.sum("orders").alias("distinct_pairs"),
        F.sum("of_teacher").alias("unknown_teacher_rows"),
        F.sum("of_order").alias("unknown_order_rows"),
        F.max("teachers").alias("max_teachers_per_order"),
        F.max("orders").alias("max_orders_per_teacher"),
    )
    return totals_df.fillna(0)
