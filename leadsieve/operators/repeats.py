"""Counting a repeated row once, without sending all of its columns through a shuffle.

Most jobs compare whole rows and then use a few of their columns. In a wide table the other columns, long texts among
them, are therefore represented by a 128-bit fingerprint. Among a trillion different rows, the chance that any two
share one is about one in 10**15.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted
from leadsieve.operators.joins import split_skewed_rows
from leadsieve.session import compute_task_count
from leadsieve.sources.scratch import stored
from leadsieve.sources.sizes import source_fits_broadcast

# Up to this many columns, a row is about as cheap to shuffle as its fingerprint.
_MAX_NARROW_COLUMNS = 6

_NARROW_ROWS_PER_TASK = 500_000

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

_PRECOUNTED_COL = "_counted_copies"

# Maps each table name to its `counted_once` result.
CountedTables = Mapping[str, DataFrame]


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns and add each row's occurrence count as `copies`."""
    return rows.groupBy(*map(quoted, rows.columns)).agg(F.count("*").alias("copies"))


def select_with_fingerprint(rows: DataFrame, *keep: Column | str) -> DataFrame:
    """Select the `keep` columns or expressions, plus a hash of the whole row in `FINGERPRINT_COLUMNS`."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_args = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, rows.columns)
    )
    hash_cols = (
        F.expr(f"xxhash64({seed}, {hash_args}) AS {name}")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    return rows.select(*keep, *hash_cols)


def count_by_fingerprint(rows: DataFrame, *keep: Column | str) -> DataFrame:
    """Deduplicate whole rows and return the `keep` columns or expressions with the occurrence count `copies`."""
    if _PRECOUNTED_COL in rows.columns:
        return rows.select(*keep, F.col(_PRECOUNTED_COL).alias("copies"))
    if len(rows.columns) <= _MAX_NARROW_COLUMNS:
        return _deduplicate_narrow_with_counts(rows, rows.columns).select(
            *keep, "copies"
        )
    return deduplicate_with_counts(select_with_fingerprint(rows, *keep)).drop(
        *FINGERPRINT_COLUMNS
    )


def counted_once(rows: DataFrame, key: str, keep: Iterable[str]) -> DataFrame:
    """Materialize deduplicated rows and counts, so `count_by_fingerprint` and `distinct_rows` need no further shuffle.

    Only the `keep` columns are retained. Narrow rows are co-located by `key` so that they compress well.
    """
    keep_cols = list(map(quoted, keep))
    counts_df = (
        _deduplicate_narrow_with_counts(rows, [key])
        if len(rows.columns) <= _MAX_NARROW_COLUMNS
        else count_by_fingerprint(rows, *keep_cols)
    )
    return stored(counts_df.select(*keep_cols, F.col("copies").alias(_PRECOUNTED_COL)))


def distinct_rows(rows: DataFrame, *keep: Column | str) -> DataFrame:
    """Return the equivalent of `rows.distinct().select(*keep)`."""
    return count_by_fingerprint(rows, *keep).drop("copies")


def _deduplicate_narrow_with_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `deduplicate_with_counts` with a bounded number of rows per task.

    One input split of a narrow table holds many millions of rows, and partial aggregation would keep them all in memory
    to remove a few duplicates. Only skewed keys are therefore aggregated before the shuffle, and the rest after it.
    """
    if source_fits_broadcast(rows):
        return deduplicate_with_counts(rows)
    non_skewed_df, skewed_df = split_skewed_rows(rows, keys)
    num_partitions = compute_task_count(
        rows.sparkSession, rows.count(), _NARROW_ROWS_PER_TASK
    )
    repartitioned_df = non_skewed_df.repartition(num_partitions, *map(quoted, keys))
    return deduplicate_with_counts(repartitioned_df).union(
        deduplicate_with_counts(skewed_df)
    )
