"""Data quality audits before and after preparation, so that no row is dropped silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.operators import audits, feature_summaries
from leadsieve.operators.folding import distinct_merged_orders, merge_duplicate_orders
from leadsieve.operators.orders import own_label, passes_checks
from leadsieve.operators.profile import class_balance
from leadsieve.operators.repeats import CountedTables, distinct_rows
from leadsieve.operators.unions import union_all, union_with_source
from leadsieve.plans.inputs import past_sources, read_counted_tables
from leadsieve.rules import LABEL
from leadsieve.sources.schemas import (
    INCOMING_ORDERS,
    LESSON_ORDERS,
    PREFERRED_TEACHERS,
    SUITABLE_TEACHERS,
    TEACHERS,
)
from leadsieve.sources.scratch import stored
from leadsieve.sources.tables import read_table, read_tables


def rejected_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the full rejected order rows with their rejection reason, and count them by id and reason."""
    quarantine = stored(
        audits.find_rejected_rows(read_table(spark, folder, LESSON_ORDERS)), output
    )
    return quarantine.groupBy("id", "reason").agg(
        F.sum("removed_rows").alias("removed_rows")
    )


def cleaning_retention(
    spark: SparkSession, folder: str, *, counted: CountedTables | None = None
) -> DataFrame:
    """Count the order and link rows retained after each cleaning and join stage."""
    orders, links = read_counted_tables(
        spark, folder, counted, LESSON_ORDERS, SUITABLE_TEACHERS
    )
    return union_with_source(
        {
            LESSON_ORDERS.name: audits.order_retention(orders),
            SUITABLE_TEACHERS.name: audits.link_retention(links, orders),
        }
    )


def orders_without_teacher(spark: SparkSession, folder: str) -> DataFrame:
    """List the prepared orders excluded from training and scoring because they have no available teacher."""
    orders, links = read_tables(spark, folder, LESSON_ORDERS, SUITABLE_TEACHERS)
    return audits.find_unserved_orders(
        distinct_merged_orders(orders, features=()), links
    )


def link_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check both link tables for unknown teacher and order ids, duplicate pairs and maximum fan-out."""
    teacher_ids = read_table(spark, folder, TEACHERS).select("id")
    order_ids = union_all(
        orders.select("id")
        for orders in read_tables(spark, folder, LESSON_ORDERS, INCOMING_ORDERS)
    )
    return union_with_source(
        {
            table.name: audits.link_statistics(
                read_table(spark, folder, table), teacher_ids, order_ids
            )
            for table in (SUITABLE_TEACHERS, PREFERRED_TEACHERS)
        }
    )


def joined_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column after the joins, before filling null notes and dropping orders without a teacher."""
    return feature_summaries.count_nulls(past_sources(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report the class balance before and after merging duplicate orders, and after the joins."""
    orders = read_table(spark, folder, LESSON_ORDERS)
    stages = {
        "before_folding": distinct_rows(
            orders.filter(passes_checks()), own_label().alias(LABEL)
        ),
        "prepared_orders": merge_duplicate_orders(orders, features=()),
        "feature_rows": past_sources(spark, folder, keep=[]).offers(),
    }
    return union_with_source(
        {stage: class_balance(df, LABEL) for stage, df in stages.items()}, "stage"
    )
