"""Data profiling for any table. Column profiles process all columns at once and return one row per column."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.arithmetic import percent
from leadsieve.functions.columns import (
    name_at,
    per_column_structs,
    quoted,
    string_array,
)
from leadsieve.operators.repeats import count_by_fingerprint
from leadsieve.operators.stacking import unpivot_by_type
from leadsieve.operators.unions import union_all


def aggregate_columns(
    rows: DataFrame,
    columns: Iterable[str],
    group_by: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate to one row per group and `column_name`. `agg_exprs` are SQL templates where `{0}` is the column."""
    return (
        rows.groupBy(*group_by)
        .agg(per_column_structs(columns, **agg_exprs).alias("measures"))
        .select(*group_by, F.inline("measures"))
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return the ordinal position, data type, `row_count` and non-null count (`filled_count`) of every column."""
    column_stats = per_column_structs(
        rows.columns, row_count="count(*)", filled_count="count({0})"
    )
    exploded = rows.agg(column_stats.alias("measures")).select(
        F.posexplode("measures").alias("position", "column")
    )
    return exploded.select(
        "column.column_name",
        (F.col("position") + 1).alias("column_number"),
        name_at(sql_type for _, sql_type in rows.dtypes).alias("data_type"),
        "column.row_count",
        "column.filled_count",
    )


def table_size(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's `row_count`, `column_count`, `missing_cells` and `text_chars`."""
    non_null_counts = [f"count({quoted(name)})" for name in rows.columns]
    lengths = [
        f"coalesce(sum(length({quoted(name)})), 0)"
        for name, sql_type in rows.dtypes
        if sql_type == "string"
    ]
    return rows.selectExpr(
        "count(*) AS row_count",
        f"{len(non_null_counts)} AS column_count",
        f"{len(non_null_counts)} * count(*) - ({' + '.join(non_null_counts)}) AS missing_cells",
        f"{' + '.join(lengths) or '0L'} AS text_chars",
    )


def null_counts_by_key_range(rows: DataFrame, key: str, range_width: int) -> DataFrame:
    """Count the nulls in every column for each non-empty key range of size `range_width`."""
    bucketed = rows.withColumn(
        "range_start", F.col(key) - F.pmod(F.col(key), F.lit(range_width))
    )
    null_counts = aggregate_columns(
        bucketed,
        rows.columns,
        ["range_start"],
        row_count="count(*)",
        missing_count="count(*) - count({0})",
    )
    return null_counts.withColumn(
        "missing_share", F.col("missing_count") / F.col("row_count")
    )


def duplicate_row_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with the `row_count` and the number and percentage of duplicates, excluding first occurrences."""
    row_count = F.coalesce(F.sum("copies"), F.lit(0))
    duplicate_count = row_count - F.count("*")
    return count_by_fingerprint(rows).agg(
        row_count.alias("row_count"),
        duplicate_count.alias("surplus_rows"),
        percent(duplicate_count, row_count).alias("surplus_percent"),
    )


def class_balance(rows: DataFrame, label: str) -> DataFrame:
    """Return one row each for labels 0 and 1, with their `row_count` and `share_percent`."""

    def build_class_stats(value: int) -> Column:
        count = F.count_if(F.col(label) == value)
        return F.struct(
            F.lit(value).cast("tinyint").alias(label),
            count.alias("row_count"),
            percent(count, F.count("*")).alias("share_percent"),
        )

    return rows.agg(
        F.array(build_class_stats(0), build_class_stats(1)).alias("classes")
    ).select(F.inline("classes"))


def distinct_value_counts(
    rows: DataFrame,
    key_columns: Sequence[str] = ("*",),
    precounted: DataFrame | None = None,
) -> DataFrame:
    """Return the exact `distinct_count` of every column and whether it `is_unique` among the table's distinct rows.

    `key_columns` must be sufficient to identify a distinct row. Columns of the same type are unpivoted and deduplicated
    together, because multiple `count(DISTINCT ...)` in one query would replicate each full row once per column.
    Pass the output of `counted_once` as `precounted` to avoid comparing the rows again.
    """
    distinct_values = [
        unpivoted.distinct().select("position") for unpivoted in unpivot_by_type(rows)
    ]
    distinct_rows = count_by_fingerprint(
        rows.select(*key_columns) if precounted is None else precounted
    )
    counts = (
        union_all([*distinct_values, distinct_rows.select(F.lit(-1).alias("position"))])
        .groupBy("position")
        .count()
    )
    named_counts = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("position", "count"))).alias(
            "counts"
        )
    ).select(
        "counts",
        F.posexplode(string_array(rows.columns)).alias("position", "column_name"),
    )
    return named_counts.selectExpr(
        "column_name",
        "coalesce(counts[position], 0) AS distinct_count",
        "coalesce(counts[position], 0) = coalesce(counts[-1], 0) AS is_unique",
    )


def flag_balance(rows: DataFrame, flags: Sequence[str]) -> DataFrame:
    """For each flag, count the rows with 0, with 1, and with any other value including null."""
    counts = aggregate_columns(
        rows,
        flags,
        zero_count="count_if({0} = 0)",
        one_count="count_if({0} = 1)",
        other_count="count(*) - count_if({0} = 0) - count_if({0} = 1)",
    )
    return counts.withColumnRenamed("column_name", "flag_name")


def unexpected_value_counts(
    rows: DataFrame, expected: Mapping[str, float]
) -> DataFrame:
    """Return the number and percentage of rows that differ from each column's expected value. Nulls are mismatches."""

    def build_mismatch_stats(name: str, value: float) -> Column:
        mismatch_count = F.count_if(~F.col(name).eqNullSafe(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(float(value)).alias("expected_value"),
            F.count("*").alias("row_count"),
            mismatch_count.alias("off_count"),
            percent(mismatch_count, F.count("*")).alias("off_percent"),
        )

    column_stats = F.array(
        *(build_mismatch_stats(name, value) for name, value in expected.items())
    )
    return rows.agg(column_stats.alias("columns")).select(F.inline("columns"))


def first_distinct_values(
    rows: DataFrame, columns: Sequence[str], key: str, limit: int = 10
) -> DataFrame:
    """Return the first `limit` distinct values of each text column, including null, ordered by their minimum `key`."""
    unpivoted = rows.select(
        key, F.inline(per_column_structs(columns, example="CAST({0} AS STRING)"))
    )
    distinct_values = unpivoted.groupBy("column_name", "example").agg(
        F.min(key).alias("first_id")
    )
    # Spark pushes the `row_number` limit below the shuffle, so each window only receives the top rows of each task.
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy("first_id", "example")
    )
    ranked = distinct_values.select(
        "column_name", row_number.alias("example_number"), "first_id", "example"
    )
    return ranked.filter(F.col("example_number") <= limit)
