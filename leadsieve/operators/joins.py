"""Skew-tolerant equi-joins, and pre-filtering to avoid shuffling rows that cannot match."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted
from leadsieve.rules import SEED
from leadsieve.session import get_shuffle_partitions
from leadsieve.sources.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_source_bytes,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Maps the hash of each skewed key to its number of salt buckets.
SaltCounts = dict[int, int]

# Sample a few hundred rows per shuffle partition, enough to detect a key that would fill a whole partition.
_SAMPLED_BYTES_PER_PARTITION = 128 * 1024
_SALTS_PER_PARTITION = 8
_MIN_ROWS_PER_SALT = 100

# A 64-bit word plus its index.
_BYTES_PER_BITMAP_WORD = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    distinct: bool = False,
    row_keys: DataFrame | SaltCounts | None = None,
    table_keys: DataFrame | None = None,
    dealt_by: Column | str = "*",
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table`. With `distinct`, deduplicate `rows` first.

    The table is broadcast if it is small enough. Otherwise skewed keys are salted across several tasks and the
    matching table rows are replicated for each salt. Adaptive query execution handles any remaining skew.

    Three optional hints affect task balance but never the result:

    - `row_keys`: a cheaper DataFrame with a similar key distribution, sampled for skewed keys instead of `rows`,
      or a precomputed result of `frequent_keys`.
    - `table_keys`: a similar stand-in DataFrame for the table, for inner joins only. Without it, the table is
      assumed to have few rows per key.
    - `dealt_by`: the expression hashed to assign salts, by default the whole row. If many rows may be identical,
      pass something else that is deterministic across task retries, such as the input partition.
    """
    if table_keys is not None and how != "inner":
        raise ValueError("Only an inner join can deal out the rows of its table")
    keys = list(keys)
    if fits_broadcast(table, made_from=table_keys):
        return (rows.distinct() if distinct else rows).join(
            F.broadcast(table), keys, how
        )

    row_salt_counts = (
        row_keys
        if isinstance(row_keys, dict)
        else frequent_keys(rows if row_keys is None else row_keys, keys)
    )
    table_salt_counts = (
        {}
        if table_keys is None
        else _confirm_salt_counts(frequent_keys(table_keys, keys), table, keys)
    )
    if distinct:
        # Without skewed keys no row is heavily duplicated, so deduplication and the join can share one shuffle by key.
        rows = (rows if row_salt_counts else rows.repartition(*keys)).distinct()
    if table_salt_counts:
        row_salt_counts = _confirm_salt_counts(row_salt_counts, rows, keys)
    salt_cols = []
    if row_salt_counts:
        salt_cols.append("_row_salt")
        rows, table = _salt_and_replicate(
            rows, table, keys, row_salt_counts, salt_cols[-1], dealt_by
        )
    if table_salt_counts:
        salt_cols.append("_table_salt")
        table, rows = _salt_and_replicate(
            table, rows, keys, table_salt_counts, salt_cols[-1]
        )
    return rows.join(table, keys + salt_cols, how).drop(*salt_cols)


def split_by_key_bitmap(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (possible matches, definite non-matches) on an integer key, without shuffling them.

    The table's keys are mapped into a bitmap capped at the broadcast threshold, regardless of their cardinality.
    Collisions only cause false positives; the default threshold allows 40 million bits. A table with more rows than
    bits would saturate the bitmap, so in that case it is skipped and all rows are returned as possible matches.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_BITMAP_WORD
    if num_words < 1 or (
        estimate_source_bytes(table) > 64 * num_words and table.count() > 64 * num_words
    ):
        return rows, rows.limit(0)
    word_index = F.pmod(F.shiftright(key, 6), F.lit(num_words))
    bit_index = F.pmod(F.col(key), F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = F.broadcast(
        table.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    bit_is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return rows.join(bitmap, bit_is_set, "left_semi"), rows.join(
        bitmap, bit_is_set, "left_anti"
    )


def frequent_keys(rows: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Sample `rows` and return salt counts for keys that would fill more than half a shuffle partition.

    There are at most twice as many such keys as partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(
        1.0,
        max(
            num_partitions
            * _SAMPLED_BYTES_PER_PARTITION
            / max(estimate_source_bytes(rows), 1),
            1e-4,
        ),
    )
    sampled = (
        rows.select(*keys)
        .sample(fraction, SEED)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    counts = dict(
        sampled.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    rows_per_partition = counts.pop(None, 0) / num_partitions
    return {
        key_hash: math.ceil(_SALTS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in counts.items()
        if count > max(rows_per_partition / 2, 1)
    }


def split_skewed_rows(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that are safe to shuffle by key and those with skewed keys (see `frequent_keys`)."""
    quoted_keys = list(map(quoted, keys))
    skewed_hashes = frequent_keys(rows, quoted_keys)
    is_skewed = F.expr(
        f"xxhash64({', '.join(quoted_keys)}) IN ({_to_bigint_literals(skewed_hashes)})"
        if skewed_hashes
        else "false"
    )
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def _confirm_salt_counts(
    salt_counts: SaltCounts, rows: DataFrame, keys: list[str]
) -> SaltCounts:
    """Cap salt counts using the actual join input, since a raw sample includes duplicates removed before the join.

    Each salt replicates the other side's matching rows, so the cap keeps replication small relative to the join output.
    """
    if not salt_counts:
        return {}
    key_hash = F.xxhash64(*keys).alias("key_hash")
    counts = (
        rows.select(key_hash)
        .filter(f"key_hash IN ({_to_bigint_literals(salt_counts)})")
        .groupBy("key_hash")
        .count()
    )
    confirmed = counts.filter(F.col("count") >= 2 * _MIN_ROWS_PER_SALT).collect()
    return {
        key_hash: min(salt_counts[key_hash], count // _MIN_ROWS_PER_SALT)
        for key_hash, count in confirmed
    }


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: list[str],
    salt_counts: SaltCounts,
    salt_col: str,
    salt_by: Column | str = "*",
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_col` to both sides: assign one salt to each `skewed_df` row and replicate `other_df` rows per salt.

    Salts are hash-based rather than random, so a retried task sends every row to the same partition.
    """
    typed_keys = ", ".join(
        f"CAST({quoted(key)} AS {skewed_df.schema[key].dataType.simpleString()})"
        for key in keys
    )
    # Round salt counts up to powers of two so that any number of keys needs only a few hash set lookups.
    hashes_by_count = defaultdict(list)
    for key_hash, count in salt_counts.items():
        hashes_by_count[1 << (count - 1).bit_length()].append(key_hash)
    cases = (
        f"WHEN xxhash64({typed_keys}) IN ({_to_bigint_literals(hashes)}) THEN {n}"
        for n, hashes in hashes_by_count.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    return (
        skewed_df.withColumn(
            salt_col,
            F.when(num_salts > 1, F.pmod(F.hash(salt_by), num_salts)).otherwise(0),
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _to_bigint_literals(hashes: Iterable[int]) -> str:
    return ", ".join(f"{key_hash}L" for key_hash in hashes)
