"""Fixed-size random sampling that depends only on the data and the seed, not on partitioning or file layout."""

import random
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import quoted
from leadsieve.operators.ranking import add_running_totals
from leadsieve.operators.repeats import deduplicate_with_counts
from leadsieve.rules import SEED
from leadsieve.sources.literals import create_literal_df

_NUM_BUCKETS = 4096


def draw_rows(df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample `sample_size` rows without replacement, numbered by `draw_number`. Duplicates count as separate rows.

    Positions are sampled from a logical ordering of the rows by hash bucket, then by value. One scan counts the rows
    per bucket and a second sorts only the sampled buckets, which avoids shuffling the full table.
    """
    columns = [quoted(name) for name in df.columns]
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*columns), F.lit(_NUM_BUCKETS))
    )
    bucket_sizes = dict(sorted(bucketed_df.groupBy("_bucket").count().collect()))
    buckets = list(bucket_sizes)
    offsets = [0, *accumulate(bucket_sizes.values())]

    draws = []
    for draw_number, position in enumerate(
        random.Random(seed).sample(range(offsets[-1]), min(sample_size, offsets[-1])), 1
    ):
        index = bisect_right(offsets, position) - 1
        draws.append((draw_number, buckets[index], position - offsets[index]))

    candidates_df = deduplicate_with_counts(
        bucketed_df.filter(F.col("_bucket").isin([bucket for _, bucket, _ in draws]))
    )
    cumulative_df = add_running_totals(candidates_df, ["_bucket"], columns, ["copies"])
    positions_df = create_literal_df(
        df.sparkSession, draws, "draw_number int, _bucket bigint, _position bigint"
    )
    is_sampled = F.col("_position").between(
        F.col("running_copies") - F.col("copies"), F.col("running_copies") - 1
    )
    return (
        cumulative_df.join(positions_df, "_bucket")
        .filter(is_sampled)
        .select("draw_number", *columns)
    )
