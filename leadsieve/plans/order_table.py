"""Incremental upserts of new and updated orders into the persisted order table."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators.row_versions import latest_versions
from leadsieve.operators.upsert import KeyedTable
from leadsieve.sources.schemas import LESSON_ORDERS, ORDER_DELIVERIES
from leadsieve.sources.scratch import new_scratch_path
from leadsieve.sources.tables import read_table


def get_order_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the order table at `location`, which keeps the rows from the latest delivery for each id."""
    keep_latest = partial(latest_versions, key="id", time="received_at")
    return KeyedTable(spark, location, ORDER_DELIVERIES.ddl, "id", keep_latest)


def create_order_table(table: KeyedTable, historical_orders: DataFrame) -> None:
    """Initialize the table with deduplicated historical orders and a null `received_at`. No-op if it exists."""
    initial_df = historical_orders.withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz")
    )
    table.create(initial_df.selectExpr(*ORDER_DELIVERIES.columns).distinct())


def merge_deliveries(table: KeyedTable, deliveries: DataFrame) -> None:
    """Upsert one batch of deliveries. Idempotent: replaying this batch or an earlier one has no effect."""
    table.merge(deliveries.selectExpr(*ORDER_DELIVERIES.columns))


def upsert_incoming_orders(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert deliveries into the order table, initializing it from historical orders if it does not exist.

    The backlog is split into `batches` equal `received_at` intervals, each committed separately.
    """
    if batches < 1:
        raise ValueError(f"There must be at least one batch, not {batches}")
    table = get_order_table(spark, output or new_scratch_path(spark, "orders"))
    if not table.exists():
        create_order_table(table, read_table(spark, folder, LESSON_ORDERS))
    deliveries = read_table(spark, folder, ORDER_DELIVERIES)
    min_ts, max_ts = deliveries.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is not None:
        boundaries = [
            *(min_ts + (max_ts - min_ts) / batches * index for index in range(batches)),
            max_ts,
        ]
        for start, end in pairwise(
            F.lit(str(ts)).cast("timestamp_ntz") for ts in boundaries
        ):
            merge_deliveries(
                table, deliveries.filter(F.col("received_at").between(start, end))
            )
    return table.read()
