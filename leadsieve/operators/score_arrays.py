"""Exact ROC-AUC and average precision for rows with an array of scores, such as one per stage of a boosted model.

Exploding the arrays would multiply the row count by their length. Instead, each task sorts its scores, splits them at
shared range boundaries, and shuffles them as arrays. Each range of each array position is then evaluated independently.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import double_array
from leadsieve.rules import LABEL, SEED
from leadsieve.session import get_shuffle_partitions

# Rows a task holds in memory at once. Equal scores are pre-aggregated, so ties cannot overflow a range.
ROWS_PER_RANGE = 4_000_000

_SAMPLED_ROWS_PER_RANGE = 100
_BATCHES_PER_SORT_BUFFER = 10
# Spark sorts all of a task's partial histograms to group them, so many more ranges per task would spill to disk.
_RANGES_PER_TASK = 4

# Arrays are packed as binary because the JVM copies bytes in bulk but arrays element by element.
_HISTOGRAM_SCHEMA = "position int, score_range int, paid boolean, rows_above bigint, scores binary, counts binary"
_PARTIAL_METRICS_SCHEMA = "position int, paid double, unpaid double, misordered_pairs double, precision_sum double"

# Takes a matrix of shape (num_inputs, num_rows) and yields the rows' scores for each position in order.
StagedScoresFn = Callable[[np.ndarray], Iterable[np.ndarray]]


def ranking_metrics_by_position(
    df: DataFrame,
    scores: Column,
    rows_per_range: int = ROWS_PER_RANGE,
    stages: StagedScoresFn = iter,
) -> DataFrame:
    """Compute `roc_auc` and `average_precision` for each `position` in the equal-length `scores` of labelled rows.

    Both are defined as in `metrics.compute_quality_metrics`. The input is scanned up to three times. If `stages` is
    given, the arrays hold only its inputs, and each task computes the scores one position at a time, however many
    positions there are.
    """
    df = df.select(LABEL, scores.alias("scores"))
    edges = _estimate_range_bounds(df, stages, rows_per_range)
    histograms_df = df.mapInArrow(
        partial(_build_partial_histograms, edges, stages), _HISTOGRAM_SCHEMA
    )
    num_partitions = math.ceil(
        sum(len(bounds) + 1 for bounds in edges.values()) / _RANGES_PER_TASK
    )
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        histograms_df = histograms_df.repartition(
            num_partitions, "position", "score_range"
        )
    range_metrics_df = histograms_df.groupBy("position", "score_range").applyInArrow(
        _compute_range_metrics, _PARTIAL_METRICS_SCHEMA
    )
    paid_count = F.sum("paid")
    unpaid_count = F.sum("unpaid")
    return range_metrics_df.groupBy("position").agg(
        (1 - F.try_divide(F.sum("misordered_pairs"), paid_count * unpaid_count)).alias(
            "roc_auc"
        ),
        F.try_divide(F.sum("precision_sum"), paid_count).alias("average_precision"),
    )


def _estimate_range_bounds(
    df: DataFrame, stages: StagedScoresFn, rows_per_range: int
) -> dict[int, np.ndarray]:
    """Estimate each position's range boundaries from sample quantiles. They affect load balance, not the result."""
    num_ranges = math.ceil(df.count() / rows_per_range)
    if num_ranges < 2:
        return {}
    sample_df = df.sample(min(1.0, _SAMPLED_ROWS_PER_RANGE / rows_per_range), SEED)
    probabilities = double_array(index / num_ranges for index in range(1, num_ranges))
    exploded_df = sample_df.mapInArrow(
        partial(_explode_scores, stages), "position bigint, score double"
    )
    quantiles_df = exploded_df.groupBy("position").agg(
        F.percentile_approx("score", probabilities, 10 * num_ranges)
    )
    return {position: np.unique(edges) for position, edges in quantiles_df.collect()}


def _to_score_matrix(
    table: pa.Table | pa.RecordBatch, row_order: np.ndarray | slice = slice(None)
) -> np.ndarray:
    return (
        pc.list_flatten(table["scores"])
        .to_numpy()
        .reshape(len(table), -1)[row_order]
        .T.copy()
    )


def _explode_scores(
    stages: StagedScoresFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.array(list(stages(_to_score_matrix(batch))))
        yield pa.record_batch(
            {
                "position": np.arange(len(scores)).repeat(len(batch)),
                "score": scores.ravel(),
            }
        )


def _build_partial_histograms(
    edges: Mapping[int, np.ndarray],
    stages: StagedScoresFn,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a histogram per position, range and class: distinct scores, counts, and the row count of higher ranges."""
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_SORT_BUFFER)):
        is_paid = table[LABEL].to_numpy() == 1
        label_order = np.argsort(is_paid, kind="stable")
        unpaid_count = np.count_nonzero(~is_paid)
        for position, stage_scores in enumerate(
            stages(_to_score_matrix(table, label_order))
        ):
            for paid, class_scores in (
                (False, stage_scores[:unpaid_count]),
                (True, stage_scores[unpaid_count:]),
            ):
                scores, counts = np.unique(class_scores, return_counts=True)
                offsets = np.r_[
                    0, np.searchsorted(scores, edges.get(position, [])), len(scores)
                ]
                range_ids = np.arange(len(offsets) - 1, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "position": np.full_like(range_ids, position),
                        "score_range": range_ids,
                        "paid": np.full(len(range_ids), paid),
                        "rows_above": _suffix_sums(counts)[offsets[1:]],
                        "scores": _pack_slices(
                            scores.astype(np.float64, copy=False), offsets
                        ),
                        "counts": _pack_slices(counts.astype(np.int32), offsets),
                    }
                )


def _pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of `values` between consecutive offsets to bytes."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _compute_range_metrics(pieces: pa.Table) -> pa.Table:
    """Compute the contribution of one range's paid rows to ROC-AUC and average precision."""
    paid_scores, paid_counts, paid_suffix_sums = _merge_histograms(
        pieces.filter(pc.field("paid"))
    )
    unpaid_scores, unpaid_counts, unpaid_suffix_sums = _merge_histograms(
        pieces.filter(~pc.field("paid"))
    )
    indices = np.searchsorted(unpaid_scores, paid_scores)
    next_unpaid_scores = (
        unpaid_scores.take(indices, mode="clip") if len(unpaid_scores) else paid_scores
    )
    is_tied = (indices < len(unpaid_scores)) & (
        (next_unpaid_scores == paid_scores) | np.isnan(paid_scores)
    )
    paid_at_least = paid_suffix_sums[:-1]
    unpaid_at_least = unpaid_suffix_sums[indices]
    unpaid_higher = unpaid_suffix_sums[indices + is_tied]
    return pa.table(
        {
            "position": pieces["position"][:1],
            "paid": [float(paid_counts.sum())],
            "unpaid": [float(unpaid_counts.sum())],
            "misordered_pairs": [paid_counts @ ((unpaid_at_least + unpaid_higher) / 2)],
            "precision_sum": [
                paid_counts @ (paid_at_least / (paid_at_least + unpaid_at_least))
            ],
        }
    )


def _merge_histograms(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge one class's histograms into sorted distinct scores, counts, and suffix sums that include higher ranges.

    A plain sort is several times faster than an argsort, so only scores with a count above 1 are argsorted.
    """
    scores = np.frombuffer(b"".join(pieces["scores"].to_pylist()), np.float64)
    counts = np.frombuffer(b"".join(pieces["counts"].to_pylist()), np.int32)
    distinct_scores, totals = np.unique(scores, return_counts=True)
    duplicate_indices = np.flatnonzero(counts > 1)
    duplicate_indices = duplicate_indices[np.argsort(scores[duplicate_indices])]
    np.add.at(
        totals,
        np.searchsorted(distinct_scores, scores[duplicate_indices]),
        counts[duplicate_indices].astype(totals.dtype) - 1,
    )
    return (
        distinct_scores,
        totals,
        _suffix_sums(totals) + pieces["rows_above"].to_numpy().sum(),
    )


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the reverse cumulative sum of `counts`, with a trailing 0."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts[::-1], out=sums[:-1][::-1])
    return sums
