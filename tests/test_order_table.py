"""Tests for upserting deliveries into the persisted order table."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadsieve.plans.order_table import (
    create_order_table,
    merge_deliveries,
    get_order_table,
)
from leadsieve.plans.order_table_sql import CURRENT_ORDERS
from leadsieve.sources.schemas import LESSON_ORDERS, ORDER_DELIVERIES
from leadsieve.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import make_dataframe


@pytest.fixture
def table(spark, tmp_path):
    orders = get_order_table(spark, str(tmp_path))
    create_order_table(
        orders,
        make_dataframe(
            spark, LESSON_ORDERS, {"id": 1, "coef": 1.0}, {"id": 2, "coef": 1.0}
        ),
    )
    return orders


@pytest.fixture
def edit(spark):
    return make_dataframe(
        spark,
        ORDER_DELIVERIES,
        {"id": 1, "coef": None, "received_at": datetime(2024, 1, 1)},
    )


@pytest.mark.parametrize(
    "snapshot_share", [0, 100], ids=["always a snapshot", "never a snapshot"]
)
def test_merges_are_commutative_and_idempotent(
    spark, dirty_folder, tmp_path, snapshot_share
):
    historical_orders, deliveries = read_tables(
        spark, dirty_folder, LESSON_ORDERS, ORDER_DELIVERIES
    )
    orders = replace(
        get_order_table(spark, str(tmp_path)), snapshot_share=snapshot_share
    )
    create_order_table(orders, historical_orders)
    for month in (2, 1, 1):
        merge_deliveries(orders, deliveries.filter(F.month("received_at") == month))
    create_order_table(orders, historical_orders)
    assert_matches_sql(orders.read(), dirty_folder, CURRENT_ORDERS)


def test_small_merge_writes_only_upserted_rows(spark, medium_folder, edit, tmp_path):
    orders = get_order_table(spark, str(tmp_path))
    create_order_table(orders, read_table(spark, medium_folder, LESSON_ORDERS))
    files_before = set(tmp_path.rglob("*.parquet"))
    merge_deliveries(orders, edit)
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - files_before)
        ).count()
        == 1
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, edit):
    failing_table = replace(
        table,
        combine=lambda df: df.withColumn(
            "coef", F.raise_error("disk full").cast("double")
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        merge_deliveries(failing_table, edit)
    assert_rows(table.read().select("id", "coef"), [(1, 1.0), (2, 1.0)])
    merge_deliveries(table, edit)
    assert_rows(table.read().select("id", "coef"), [(1, None), (2, 1.0)])
