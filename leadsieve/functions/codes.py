"""Predicates on code and flag columns, and the small integer encodings derived from them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadsieve.rules import DECISION_THRESHOLD, PAID_STATUSES, PRICE_BAND_EDGES

Overflow = Literal["null", "wrap"]


def at_most_or_null(code: Column, limit: int) -> Column:
    """Return true if the code is null or at most `limit`."""
    return code.isNull() | (code <= limit)


def not_equal_or_null(code: Column, value: int) -> Column:
    """Return true if the code is null or differs from `value`."""
    return code.isNull() | (code != value)


def any_flag_set(flag_cols: Sequence[str]) -> Column:
    """Return true if any flag column equals 1, otherwise false (never null)."""
    return reduce(or_, (F.col(flag_col).eqNullSafe(1) for flag_col in flag_cols))


def label_from_status(
    status: Column, paid_statuses: Sequence[int] = PAID_STATUSES
) -> Column:
    """Return 1 for a paid status and 0 for any other status, including null."""
    return F.when(status.isin(*paid_statuses), 1).otherwise(0).cast("tinyint")


def predict_label(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def price_band(
    price: Column, edges: tuple[float, float, float] = PRICE_BAND_EDGES
) -> Column:
    """Bucket the price into bands 1 to 4. Band 3 includes the top edge, and null prices fall in band 4."""
    low, middle, high = edges
    return (
        F.when(price < low, 1)
        .when(price < middle, 2)
        .when(price <= high, 3)
        .otherwise(4)
        .cast("tinyint")
    )


def presence_flag(value: Column) -> Column:
    """Return 1 if the value is not null (even an empty string), otherwise 0."""
    return value.isNotNull().cast("tinyint")


def exceeds_byte_range(value: Column) -> Column:
    """Return true if the value is outside -128..127, otherwise false (never null)."""
    return value.isNotNull() & ~value.between(-128, 127)


def cast_to_byte(value: Column, overflow: Overflow = "null") -> Column:
    """Cast an integer to tinyint. Out-of-range values become null, or wrap around if `overflow` is 'wrap'."""
    if overflow == "null":
        return value.try_cast("tinyint")
    if overflow == "wrap":
        return (value.bitwiseAND(127) - value.bitwiseAND(128)).cast("tinyint")
    raise ValueError(f"overflow must be 'null' or 'wrap', not {overflow!r}")
