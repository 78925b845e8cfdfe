"""Duplicate column detection without comparing every pair of columns."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from leadsieve.functions.columns import name_at, quoted
from leadsieve.operators.stacking import unpivot_by_type
from leadsieve.operators.unions import union_all

# Exports mark a duplicate column with a suffix after one of these separators, as in `rating.1` or `rating__1`.
SUFFIX_SEPARATORS = (".", "__")


def find_equal_column_groups(df: DataFrame, key: str) -> list[list[str]]:
    """Return groups of two or more columns that are equal on every row, each in schema order.

    Comparison is null-safe and numbers are compared by value. One pass fingerprints each column by hashing its values
    with the row's `key`. Only columns that share a fingerprint are then compared row by row, against the first of them.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    fingerprints = _compute_column_fingerprints(df, key)
    columns_by_fingerprint = defaultdict(list)
    for position, name in enumerate(column_types):
        columns_by_fingerprint[fingerprints.get(position)].append(name)

    groups, candidates = [], list(columns_by_fingerprint.values())
    while candidates := [names for names in candidates if len(names) > 1]:
        equality_exprs = {
            other: _null_safe_equal_sql(first, other, column_types)
            for first, *others in candidates
            for other in others
        }
        comparisons_df = df.selectExpr(
            f"posexplode(array({', '.join(equality_exprs.values())})) AS (position, equal)"
        )
        mismatched_cols = {
            name
            for (name,) in comparisons_df.filter("NOT equal")
            .distinct()
            .select(name_at(equality_exprs))
            .collect()
        }
        groups += [
            [name for name in names if name not in mismatched_cols]
            for names in candidates
        ]
        candidates = [
            [name for name in names if name in mismatched_cols] for names in candidates
        ]
    return [names for names in groups if len(names) > 1]


def get_duplicate_columns(groups: list[list[str]]) -> list[str]:
    """Return the suffixed columns in `groups`. Unsuffixed columns are separate attributes that happen to be equal."""
    return [
        name
        for names in groups
        for name in names
        if any(separator in name for separator in SUFFIX_SEPARATORS)
    ]


def drop_duplicate_columns(df: DataFrame, key: str) -> DataFrame:
    """Drop the suffixed columns that equal another column."""
    return df.drop(*get_duplicate_columns(find_equal_column_groups(df, key)))


def _compute_column_fingerprints(df: DataFrame, key: str) -> dict[int, int]:
    """Return fingerprints keyed by column position. All-null columns are omitted."""

    def hash_values(values_df: DataFrame) -> DataFrame:
        value_sql = (
            "double(value)"
            if isinstance(values_df.schema["value"].dataType, NumericType)
            else "value"
        )
        # Signed 32-bit hashes keep the sum within 64 bits, whereas a sum of 64-bit hashes would overflow immediately.
        return values_df.selectExpr("position", f"hash(row_key, {value_sql}) AS term")

    unpivoted_dfs = unpivot_by_type(df, F.col(quoted(key)).alias("row_key"))
    return dict(
        union_all(map(hash_values, unpivoted_dfs))
        .groupBy("position")
        .agg(F.try_sum("term"))
        .collect()
    )


def _null_safe_equal_sql(
    left_col: str, right_col: str, column_types: dict[str, DataType]
) -> str:
    left, right = quoted(left_col), quoted(right_col)
    if column_types[left_col] == column_types[right_col]:
        return f"{left} <=> {right}"
    if not all(
        isinstance(column_types[name], NumericType) for name in (left_col, right_col)
    ):
        return f"{left} IS NULL AND {right} IS NULL"
    if any(
        isinstance(column_types[name], IntegralType) for name in (left_col, right_col)
    ):
        # Also compare as BIGINT, because doubles cannot distinguish adjacent integers beyond 2**53.
        return f"{left} <=> {right} AND try_cast({left} AS BIGINT) <=> try_cast({right} AS BIGINT)"
    return f"{left} <=> {right}"
