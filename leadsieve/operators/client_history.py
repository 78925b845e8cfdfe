"""Point-in-time client history features, as of when each order was placed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.dates import parse_timestamp
from leadsieve.operators.joins import lookup
from leadsieve.operators.orders import (
    is_original,
    is_paid,
    order_group_id,
    passes_checks,
)
from leadsieve.operators.ranking import add_running_totals
from leadsieve.operators.unions import union_all
from leadsieve.sources.scratch import stored


def compute_client_history(raw_orders_df: DataFrame) -> DataFrame:
    """Return each original order with its client's `prior_orders`, `prior_paid_orders` and `previous_order_at`.

    Only events strictly before an order count, and a payment for a duplicate is attributed to its original. Orders
    without a client or a valid date get nulls. The counts are running totals over each client's order and payment
    events, which avoids a quadratic self-join and scales to any number of orders per client.
    """
    order_groups_df = (
        raw_orders_df.filter(passes_checks())
        .groupBy(order_group_id().alias("id"))
        .agg(
            F.bool_or(is_original()).alias("has_original"),
            F.min(F.when(is_original(), F.col("client_id"))).alias("client_id"),
            F.min(F.when(is_original(), parse_timestamp("order_date"))).alias(
                "placed_at"
            ),
            F.min(F.when(is_paid(), parse_timestamp("payment_date"))).alias("paid_at"),
        )
    )
    orders_df = stored(order_groups_df.filter("has_original"))
    has_client_and_date = (
        F.col("client_id").isNotNull() & F.col("placed_at").isNotNull()
    )

    # Each order's snapshot event (placed = 0, paid = 0) sorts before all placements and payments at the same timestamp.
    events_df = orders_df.filter(has_client_and_date).selectExpr(
        "id",
        "client_id",
        """stack(3,
            placed_at, 0L, 0L,
            placed_at, 1L, 0L,
            nvl2(paid_at, greatest(placed_at, paid_at), NULL), 0L, 1L
        ) AS (at, placed, paid)""",
    )
    sort_keys = ["at", "paid", "placed", "id"]
    timeline_df = stored(
        add_running_totals(
            events_df.filter("at IS NOT NULL"),
            ["client_id"],
            sort_keys,
            ["placed", "paid"],
        )
    )
    snapshots_df = timeline_df.filter("placed = 0 AND paid = 0").selectExpr(
        "id",
        "client_id",
        "at AS placed_at",
        "running_placed AS prior_orders",
        "running_paid AS prior_paid_orders",
    )
    placements_df = timeline_df.filter("placed = 1")
    previous_orders_df = placements_df.selectExpr(
        "client_id", "running_placed AS prior_orders", "at AS previous_order_at"
    )
    history_df = lookup(snapshots_df, previous_orders_df, ["client_id", "prior_orders"])
    incomplete_df = orders_df.filter(~has_client_and_date).select(
        "id", "client_id", "placed_at"
    )
    return union_all(
        [history_df.select(*snapshots_df.columns, "previous_order_at"), incomplete_df]
    )
