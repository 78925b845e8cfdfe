"""Merge duplicate orders into their originals.

Clients often resubmit an order and pay for the duplicate. Only the original is scored, so it is labelled as paid
when any order that directly references it is paid. Rows that fail order validation are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.codes import Overflow
from leadsieve.operators.joins import lookup
from leadsieve.operators.orders import (
    is_original,
    is_paid,
    order_feature,
    order_group_id,
    build_order_features,
    own_label,
    passes_checks,
    valid_originals,
)
from leadsieve.operators.repeats import FINGERPRINT_COLUMNS, select_with_fingerprint
from leadsieve.rules import LABEL, ORDER_FEATURES, PREPARED_ORDER_COLUMNS


def _find_paid_groups(orders: DataFrame, key: str) -> DataFrame:
    """Return the groups with a payment, for labelling via a join. A window would send a skewed group to one task."""
    payments = orders.filter(passes_checks() & is_paid())
    return (
        payments.select(order_group_id().alias(key))
        .distinct()
        .withColumn(LABEL, F.lit(1).cast("tinyint"))
    )


def propagate_label(orders: DataFrame) -> DataFrame:
    """Return each distinct valid row, original or duplicate, with its `order_group`, `own_paid` and group label."""
    group_id = order_group_id().alias("order_group")
    own_paid = own_label().alias("own_paid")
    members = select_with_fingerprint(
        orders.filter(passes_checks()), "id", "original_order_id", group_id, own_paid
    )
    labelled = lookup(
        members,
        _find_paid_groups(orders, "order_group"),
        ["order_group"],
        distinct=True,
    )
    return labelled.fillna(0, [LABEL]).select(
        "id", "original_order_id", "order_group", "own_paid", LABEL
    )


def merge_duplicate_orders(
    orders: DataFrame,
    features: Sequence[str] = ORDER_FEATURES,
    overflow: Overflow = "null",
) -> DataFrame:
    """Return the id, features and group label of each distinct valid original row."""
    originals = select_with_fingerprint(
        valid_originals(orders),
        "id",
        *(order_feature(name, overflow) for name in features)
    )
    return _deduplicate_and_label(originals, orders)


def distinct_merged_orders(
    orders: DataFrame,
    features: Sequence[str] = ORDER_FEATURES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct rows of `merge_duplicate_orders`, without reading columns that cannot affect the result.

    Pass `keep` to return only those features. The row count is unchanged, but the other features are not shuffled.
    """
    originals = build_order_features(orders, features)
    if keep is not None:
        originals = select_with_fingerprint(originals, "id", *keep)
    return _deduplicate_and_label(originals, orders)


def _deduplicate_and_label(originals: DataFrame, orders: DataFrame) -> DataFrame:
    labelled = lookup(
        originals, _find_paid_groups(orders, "id"), ["id"], distinct=True
    ).drop(*FINGERPRINT_COLUMNS)
    return labelled.fillna(0, [LABEL]).selectExpr(
        *sorted(labelled.columns, key=PREPARED_ORDER_COLUMNS.index)
    )


def group_members(orders: DataFrame) -> DataFrame:
    """Return the `order_group`, `duplicate_id` (null for originals) and `paid` flag of each valid row."""
    return orders.filter(passes_checks()).select(
        order_group_id().alias("order_group"),
        F.when(~is_original(), F.col("id")).alias("duplicate_id"),
        is_paid().alias("paid"),
    )


def summarize_groups(orders: DataFrame) -> DataFrame:
    """For each order referenced by valid duplicates, count the duplicates and flag whether merging changes its label."""
    members = (
        group_members(orders)
        .groupBy("order_group", "duplicate_id")
        .agg(F.bool_or("paid").alias("paid"))
    )
    original = F.col("duplicate_id").isNull()
    paid = F.col("paid")
    groups = members.groupBy("order_group").agg(
        F.count("duplicate_id").alias("duplicate_orders"),
        F.count_if(~original & paid).alias("paid_duplicates"),
        F.bool_or(original).alias("has_original"),
        F.bool_or(original & paid).alias("original_paid"),
    )
    label_changed = (
        F.col("has_original") & ~F.col("original_paid") & (F.col("paid_duplicates") > 0)
    )
    return groups.filter(F.col("duplicate_orders") > 0).withColumn(
        "label_changed", label_changed
    )


def find_lost_payments(orders: DataFrame) -> DataFrame:
    """Return the `id`, `order_group` and `reason` for each paid order not attributed to any prepared order."""
    paid_orders = orders.filter(is_paid()).withColumn("order_group", order_group_id())
    payments = paid_orders.groupBy("id", "order_group").agg(
        F.bool_or(passes_checks()).alias("payment_passes")
    )
    targets = orders.groupBy(F.col("id").alias("order_group")).agg(
        F.bool_or(is_original()).alias("target_is_original"),
        F.bool_or(is_original() & passes_checks()).alias("target_passes"),
    )
    reason = (
        F.when(~F.col("payment_passes"), "payment_filtered")
        .when(F.col("target_is_original").isNull(), "original_absent")
        .when(~F.col("target_is_original"), "original_is_duplicate")
        .when(~F.col("target_passes"), "original_filtered")
    )
    joined = lookup(payments, targets, ["order_group"], row_keys=paid_orders)
    return joined.select("id", "order_group", reason.alias("reason")).dropna(
        subset="reason"
    )
