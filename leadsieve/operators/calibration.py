"""Exact, distributed isotonic regression of outcomes on scores, for any number of distinct scores.

Adjacent scores whose paid rate does not increase always end up in the same pool, regardless of the other scores. Each
range partition is therefore pooled in its own task, and a second pass merges only the resulting pools. Their rates are
distinct fractions, so a partition of n rows yields at most about n^(2/3) pools, and typically a few hundred.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.operators.joins import lookup
from leadsieve.operators.metrics import score_histogram
from leadsieve.sources.scratch import checkpoint_to_shared_folder, stored

_POOLED_DDL = "scorer string, score double, row_count bigint, paid_rows bigint, pool double, calibrated_proba double"


def calibrate(scored_df: DataFrame) -> DataFrame:
    """Compute `row_count`, `paid_rows` and `calibrated_proba` per `scorer` and distinct `score` from labelled rows."""
    counts_df = score_histogram(scored_df, ["scorer"]).selectExpr(
        "scorer", "score", "paid + unpaid AS row_count", "paid AS paid_rows"
    )
    # Checkpoint so that the sampled range boundaries stay the same across task retries.
    partitioned_df = checkpoint_to_shared_folder(
        counts_df.repartitionByRange("scorer", "score").withColumn(
            "range", F.spark_partition_id()
        )
    )
    scores_df = stored(
        partitioned_df.groupBy("scorer", "range")
        .applyInArrow(_pool_adjacent_violators, _POOLED_DDL)
        .drop("calibrated_proba")
    )
    pools_df = (
        scores_df.groupBy("scorer", "pool")
        .sum("row_count", "paid_rows")
        .toDF(*counts_df.columns)
    )
    merged_df = pools_df.groupBy("scorer").applyInArrow(
        _pool_adjacent_violators, _POOLED_DDL
    )
    probas_df = stored(
        merged_df.selectExpr("scorer", "score AS pool", "calibrated_proba")
    )
    return lookup(scores_df, probas_df, ["scorer", "pool"]).select(
        *counts_df.columns, "calibrated_proba"
    )


def _pool_adjacent_violators(counts: pa.Table) -> pa.Table:
    """Run the pool adjacent violators algorithm, adding each row's `pool` (its lowest score) and the pool's paid rate."""
    counts = counts.select(["scorer", "score", "row_count", "paid_rows"]).sort_by(
        "score"
    )
    pools = []
    for start, (total, paid) in enumerate(
        zip(counts["row_count"].to_pylist(), counts["paid_rows"].to_pylist())
    ):
        while pools and pools[-1][2] * total >= paid * pools[-1][1]:
            start, prev_total, prev_paid = pools.pop()
            total, paid = total + prev_total, paid + prev_paid
        pools.append((start, total, paid))
    starts, total, paid = np.array(pools).T
    pool_sizes = np.diff(starts, append=len(counts))
    pooled = counts.append_column(
        "pool", counts["score"].take(np.repeat(starts, pool_sizes))
    )
    return pooled.append_column(
        "calibrated_proba", [np.repeat(paid / total, pool_sizes)]
    )
