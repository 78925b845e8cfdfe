"""Conflict detection and latest-version selection for keys with multiple distinct rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted, text_literal
from leadsieve.operators.joins import lookup
from leadsieve.operators.repeats import deduplicate_with_counts
from leadsieve.sources.scratch import stored


def find_conflicting_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return `row_count`, `versions` and the sorted `differing_columns` for each key with conflicting rows."""
    # Duplicate keys are rare. Finding them from the key column alone keeps all other rows out of the full-row shuffle.
    duplicate_keys_df = stored(
        rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    versions_df = deduplicate_with_counts(
        lookup(rows, duplicate_keys_df, [key], "left_semi")
    )

    diff_template = (
        "IF(min({0}) != max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1, {1}, NULL)"
    )
    diff_sql = ", ".join(
        diff_template.format(quoted(name), text_literal(name))
        for name in sorted(rows.columns)
        if name != key
    )
    summary_df = versions_df.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.expr(f"concat_ws(',', {diff_sql})").alias("differing_columns"),
    )
    return summary_df.filter(F.col("versions") > 1)


def latest_versions(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the distinct rows with the latest `time` for each key. A null time is treated as the oldest.

    The result is independent of batching and of duplicate delivery, so it is safe to use in a merge.
    """
    max_time_df = rows.groupBy(key).agg(F.max(time).alias("_latest"))
    joined_df = lookup(rows, max_time_df, [key], "inner", distinct=True)
    return joined_df.filter(F.col(time).eqNullSafe(F.col("_latest"))).selectExpr(
        *map(quoted, rows.columns)
    )
