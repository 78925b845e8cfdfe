"""Order conversion reports. An order counts as paid if it or one of its direct duplicates is paid."""

from pyspark.sql import DataFrame, SparkSession

from leadsieve.operators import conversion
from leadsieve.operators.folding import distinct_merged_orders
from leadsieve.plans.inputs import past_sources
from leadsieve.sources.schemas import LESSON_ORDERS, TEACHERS
from leadsieve.sources.tables import read_table

SEGMENT_COLUMNS = (
    "source_id",
    "subject_id",
    "pupil_category_new_id",
    "lesson_place_new",
    "test_group",
)


def conversion_by_month_and_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prepared order count and conversion rate by month and price band. Undated orders get month 0."""
    group_columns = ["order_month", "lesson_price_cat"]
    orders = distinct_merged_orders(
        read_table(spark, folder, LESSON_ORDERS), group_columns
    )
    return conversion.compute_paid_shares(orders, group_columns).fillna(
        0, ["order_month"]
    )


def conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare conversion rates across sources, subjects, pupil categories, lesson locations and test groups."""
    orders = distinct_merged_orders(
        read_table(spark, folder, LESSON_ORDERS), SEGMENT_COLUMNS
    )
    return conversion.segment_conversion(orders, SEGMENT_COLUMNS)


def teacher_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders that each teacher was available for and compute their conversion rate."""
    offers = past_sources(spark, folder, keep=[]).offers()
    return conversion.teacher_paid_shares(offers, read_table(spark, folder, TEACHERS))


def term_payment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion rate for each word in order purposes and contact notes."""
    return conversion.word_conversion(past_sources(spark, folder, keep=["purpose"]))
