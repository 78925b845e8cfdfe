"""Pairwise measures of linear and non-linear association between numeric columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.columns import name_at, quoted, string_array
from leadsieve.functions.phik import phi_k
from leadsieve.operators.stacking import stack_numbers
from leadsieve.sources.literals import create_literal_df

DEFAULT_BINS = 10

# Sentinel bin index for missing values.
NULL_BIN = 255

_CELL_KEY = ("a", "b", "bin_a", "bin_b")


def fit_bins(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> Column:
    """Fit equal-width bins between each column's min and max, and return an expression that assigns bin indices.

    The indices are packed as one byte per column, which keeps rows small for shuffles and for transfer to NumPy.
    """
    if not 2 <= bins <= NULL_BIN:
        raise ValueError(
            f"The number of bins must be between 2 and {NULL_BIN}, not {bins}"
        )
    bounds = (
        stack_numbers(rows, columns)
        .groupBy("position")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    _, mins, maxs = np.array(sorted(bounds), float).T
    ranges = np.where(maxs > mins, maxs - mins, 1.0)

    @F.arrow_udf("binary")
    def bin_numbers(*arrays: pa.Array) -> pa.Array:
        values = np.column_stack(
            [array.to_numpy(zero_copy_only=False).astype(float) for array in arrays]
        )
        bin_indices = np.fmin(np.floor(bins * (values - mins) / ranges), bins - 1).clip(
            0
        )
        packed = (
            np.where(np.isnan(values), NULL_BIN, bin_indices).astype(np.uint8).tobytes()
        )
        return pa.Array.from_buffers(
            pa.binary(len(arrays)), len(values), [None, pa.py_buffer(packed)]
        ).cast("binary")

    return bin_numbers(*map(quoted, columns))


def cross_tabulate(
    binned_df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Build a contingency table for each column pair, with the `observed` count per non-empty cell (`bin_a`, `bin_b`).

    A pair is identified by the indices `a` < `b` into the sorted column names.

    Exploding each row into one row per pair would multiply the row count by 1,326 for 52 columns. Instead, each task
    accumulates the Gram matrix of its one-hot encoded rows, which holds every pair's table, and emits only those counts.
    """
    sort_order = sorted(range(len(columns)), key=columns.__getitem__)
    total_bins = len(columns) * bins

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((total_bins, total_bins), np.int64)
        for batch in batches:
            packed = np.frombuffer(
                b"".join(batch[0].to_numpy(zero_copy_only=False)), np.uint8
            )
            bin_indices = packed.reshape(-1, len(sort_order)).T[sort_order]
            one_hot = (
                bin_indices[:, None, :] == np.arange(bins, dtype=np.uint8)[:, None]
            ).reshape(total_bins, -1)
            nonempty_bins = np.flatnonzero(one_hot.any(axis=1))
            # float32 represents integers exactly up to 2**24.
            indicators = one_hot[nonempty_bins].astype(
                np.float32 if batch.num_rows < 2**24 else np.float64
            )
            counts[np.ix_(nonempty_bins, nonempty_bins)] += (
                indicators @ indicators.T
            ).astype(np.int64)
        index_a, index_b = np.nonzero(counts)
        is_ordered_pair = index_a // bins < index_b // bins
        index_a = index_a[is_ordered_pair]
        index_b = index_b[is_ordered_pair]
        cells = [
            index_a // bins,
            index_b // bins,
            index_a % bins,
            index_b % bins,
            counts[index_a, index_b],
        ]
        yield pa.record_batch(cells, names=[*_CELL_KEY, "observed"])

    partial_counts_df = binned_df.mapInArrow(
        count_cells, ", ".join(f"{name} bigint" for name in (*_CELL_KEY, "observed"))
    )
    return partial_counts_df.groupBy(*_CELL_KEY).agg(
        F.sum("observed").alias("observed")
    )


def chi2_from_bins(
    binned_df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute `chi2_matrix` from a DataFrame whose only column holds the packed bin indices of `columns`."""

    def sum_over(*keys: str) -> Column:
        return F.sum("observed").over(Window.partitionBy("a", "b", *keys))

    cells_df = cross_tabulate(binned_df, columns, bins).repartition("a", "b")
    cells_df = cells_df.withColumns(
        {
            "total_a": sum_over("bin_a"),
            "total_b": sum_over("bin_b"),
            "pair_rows": sum_over(),
        }
    )
    expected = F.col("total_a").cast("double") * F.col("total_b") / F.col("pair_rows")
    # An empty cell contributes its expected count. For each bin of a, those cells are the bins of b it never occurs with.
    empty_cells_chi2 = (
        F.col("total_a").cast("double")
        * (F.col("pair_rows") - F.sum("total_b"))
        / F.col("pair_rows")
    )
    bin_stats_df = cells_df.groupBy("a", "b", "pair_rows", "bin_a", "total_a").agg(
        (
            F.sum((F.col("observed") - expected) ** 2 / expected) + empty_cells_chi2
        ).alias("chi2"),
        F.collect_list("bin_b").alias("bins_b"),
    )
    pair_stats_df = bin_stats_df.groupBy("a", "b", "pair_rows").agg(
        F.count("*").cast("int").alias("bins_a"),
        F.size(F.array_distinct(F.flatten(F.collect_list("bins_b")))).alias("bins_b"),
        F.sum("chi2").alias("chi2"),
    )

    pairs = [
        (a, b, name_a, name_b)
        for (a, name_a), (b, name_b) in combinations(enumerate(sorted(columns)), 2)
    ]
    pairs_df = create_literal_df(
        binned_df.sparkSession,
        pairs,
        "a bigint, b bigint, column_a string, column_b string",
    )
    chi2_df = (
        pairs_df.join(pair_stats_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pair_rows", "bins_a", "bins_b"])
    )
    return chi2_df.withColumn(
        "chi2", F.when(F.least("bins_a", "bins_b") > 1, F.col("chi2"))
    )


def chi2_matrix(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute Pearson's `chi2` for each pair of binned columns (`column_a` < `column_b`), using rows with both values.

    `bins_a` and `bins_b` count the non-empty bins, and `chi2` is null if either is below 2. Scans the input twice.
    """
    return chi2_from_bins(rows.select(fit_bins(rows, columns, bins)), columns, bins)


def phik_from_chi2(chi2_df: DataFrame) -> DataFrame:
    """Compute `phik_matrix` from the output of `chi2_matrix`."""
    coefficient = phi_k(
        F.col("chi2"), F.col("pair_rows"), F.col("bins_a"), F.col("bins_b")
    )
    return chi2_df.select(
        "column_a", "column_b", "pair_rows", coefficient.alias("phi_k")
    )


def phik_matrix(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute `phi_k` and `pair_rows` for each pair of columns.

    `phi_k` is null if either column is constant over the pair's rows. Scans the input twice.
    """
    return phik_from_chi2(chi2_matrix(rows, columns, bins))


def find_redundant_columns(
    phik_df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Flag each column as `dropped` if its phi-K with an earlier column is at least `threshold`.

    `redundant_with` is the earliest such column, and `phi_k` is the coefficient for that pair.
    """
    indices = [
        (F.array_position(string_array(columns), F.col(name)) - 1).cast("int")
        for name in ("column_a", "column_b")
    ]
    pairs_df = phik_df.select(
        F.greatest(*indices).alias("position"),
        F.least(*indices).alias("earlier"),
        "phi_k",
    )
    correlated_df = pairs_df.filter(
        (F.col("phi_k") >= threshold) & (F.col("earlier") >= 0)
    )
    all_columns_df = phik_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr("int(id) AS position")
    redundancy_df = (
        all_columns_df.unionByName(correlated_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.min("earlier").alias("earlier"),
            F.min_by("phi_k", "earlier").alias("phi_k"),
        )
    )
    return redundancy_df.select(
        name_at(columns).alias("column_name"),
        F.col("earlier").isNotNull().alias("dropped"),
        name_at(columns, "earlier").alias("redundant_with"),
        "phi_k",
    )
