"""Row-level order validation and feature derivation. All functions also support streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve import rules
from leadsieve.functions.codes import (
    Overflow,
    exceeds_byte_range,
    label_from_status,
    cast_to_byte,
    at_most_or_null,
    not_equal_or_null,
    price_band,
)
from leadsieve.functions.dates import month_of_year, parse_timestamp


def order_checks() -> dict[str, Column]:
    """Return the validation conditions keyed by rejection reason, in the order they are applied during cleaning."""
    return {
        "invalid_status": at_most_or_null(F.col("status_id"), rules.MAX_STATUS_ID),
        "invalid_subject": at_most_or_null(F.col("subject_id"), rules.MAX_SUBJECT_ID),
        "additional_status": not_equal_or_null(
            F.col("additional_status_id"), rules.EXCLUDED_ADDITIONAL_STATUS
        ),
    }


def passes_checks() -> Column:
    """Return whether the row passes all validation checks. Never null."""
    return reduce(and_, order_checks().values())


def is_original() -> Column:
    """Return whether the row is an original, i.e. not marked as a duplicate of another order."""
    return F.col("original_order_id").isNull()


def order_group_id() -> Column:
    """Return the original order's id for a duplicate, and the row's own id otherwise."""
    return F.coalesce("original_order_id", "id")


def own_label() -> Column:
    """Return 1 if the row itself has a paid status, else 0."""
    return label_from_status(F.col("status_id"))


def is_paid() -> Column:
    """Return whether the row itself has a paid status. Never null."""
    return F.col("status_id").isNotNull() & F.col("status_id").isin(
        *rules.PAID_STATUSES
    )


def valid_originals(orders: DataFrame) -> DataFrame:
    """Keep the rows that pass validation and are not duplicates of another order."""
    return orders.filter(passes_checks() & is_original())


def _fill_default(name: str) -> Column:
    return (
        F.coalesce(name, F.lit(rules.ORDER_DEFAULTS[name]))
        if name in rules.ORDER_DEFAULTS
        else F.col(name)
    )


def order_month() -> Column:
    """Return the month of the year in which the order was placed, or null if the date cannot be parsed."""
    return month_of_year(parse_timestamp("order_date")).alias("order_month")


def order_feature(name: str, overflow: Overflow = "null") -> Column | str:
    """Build one prepared order column, filling nulls, casting to a byte or deriving it from date or price as needed."""
    if name == "order_month":
        return order_month()
    if name == "lesson_price_cat":
        return price_band(F.col("lesson_price")).alias(name)
    if name in rules.BYTE_COLUMNS:
        return cast_to_byte(_fill_default(name), overflow).alias(name)
    return _fill_default(name).alias(name) if name in rules.ORDER_DEFAULTS else name


def build_order_features(
    orders: DataFrame, features: Sequence[str] = rules.ORDER_FEATURES
) -> DataFrame:
    """Return the id and model features of each valid original row."""
    return valid_originals(orders).select("id", *map(order_feature, features))


def parse_dates(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return each row's id, four dates parsed as timestamps, `order_month` and parse failure count (`bad_dates`)."""
    non_null_count = sum(
        F.col(name).isNotNull().cast("int") for name in rules.ORDER_DATES
    )
    parsed = orders.select(
        "id",
        *(parse_timestamp(name, strict).alias(name) for name in rules.ORDER_DATES),
        non_null_count.alias("date_texts"),
    )
    return parsed.select(
        "id",
        *rules.ORDER_DATES,
        month_of_year(F.col("order_date")).alias("order_month"),
        (F.col("date_texts") - non_null_count).alias("bad_dates"),
    )


def cast_byte_columns(orders: DataFrame) -> DataFrame:
    """Return each row's id, byte columns cast with wraparound, and overflow count (`wrapped_values`)."""
    return orders.select(
        "id",
        *(order_feature(name, "wrap") for name in rules.BYTE_COLUMNS),
        sum(
            exceeds_byte_range(F.col(name)).cast("int") for name in rules.BYTE_COLUMNS
        ).alias("wrapped_values"),
    )
