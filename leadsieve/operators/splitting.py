"""Stratified splits into training, validation and test sets, with exact sizes.

Records in each class are ordered by a seeded hash of their content and cut at the target sizes, so the split depends
only on the data and the seed. `randomSplit` and `sampleBy` guarantee neither that nor exact sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.arithmetic import ceil_percent_of
from leadsieve.operators.joins import lookup
from leadsieve.operators.ranking import add_group_ranks
from leadsieve.rules import SEED

SPLIT_COL = "split_name"
TRAIN, VALID, TEST = "train", "valid", "test"

_SPLIT_HASH_COL = "_ticket"


@dataclass(frozen=True)
class SplitConfig:
    """The test set's percentage of each class, the validation set's percentage of the rest, and the seed."""

    test_percent: int = 10
    valid_percent: int = 20
    seed: int = SEED

    def ticket(self, identity: Sequence[str]) -> Column:
        """Return the seeded hash of `identity` used as a random sort key. Collision-free for a single integer key."""
        return F.xxhash64(F.lit(self.seed), *identity)


def in_split(*split_names: str) -> Column:
    """Return a predicate that matches rows in any of the given splits."""
    return F.col(SPLIT_COL).isin(*split_names)


def _assign_splits(
    hashed_df: DataFrame, label_col: str, config: SplitConfig
) -> DataFrame:
    tie_breakers = [
        name for name in hashed_df.columns if name not in (label_col, _SPLIT_HASH_COL)
    ]
    ranked_df = add_group_ranks(
        hashed_df, [label_col], [_SPLIT_HASH_COL, *tie_breakers]
    )
    test_size = ceil_percent_of(F.col("group_size"), config.test_percent)
    valid_size = ceil_percent_of(F.col("group_size") - test_size, config.valid_percent)
    split_name = F.when(F.col("place") <= test_size, TEST).when(
        F.col("place") <= test_size + valid_size, VALID
    )
    return ranked_df.select(
        *hashed_df.columns, split_name.otherwise(TRAIN).alias(SPLIT_COL)
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    identity: Sequence[str],
    keep: Sequence[str],
    config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Return the `keep` columns, which must include the label, and a `split_name` assigned by hashing `identity`."""
    return _assign_splits(
        df.select(*keep, config.ticket(identity).alias(_SPLIT_HASH_COL)),
        label_col,
        config,
    ).drop(_SPLIT_HASH_COL)


def split_by_key(
    df: DataFrame, label_col: str, key: str, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Assign each row the `split_name` that `stratified_split` gives its integer key. Each key must have one label.

    Only the maximum hash per class and held-out split is collected to the driver, so no join is needed.
    """
    split_hash = config.ticket([key])
    key_splits_df = _assign_splits(
        df.select(label_col, split_hash.alias(_SPLIT_HASH_COL)).distinct(),
        label_col,
        config,
    )
    cutoffs = (
        key_splits_df.filter(~in_split(TRAIN))
        .groupBy(label_col, SPLIT_COL)
        .agg(F.max(_SPLIT_HASH_COL).alias(_SPLIT_HASH_COL))
        .collect()
    )
    split_name = F.lit(TRAIN)
    for cutoff in sorted(cutoffs, key=lambda row: row[_SPLIT_HASH_COL], reverse=True):
        split_name = F.when(
            (F.col(label_col) == cutoff[label_col])
            & (split_hash <= cutoff[_SPLIT_HASH_COL]),
            cutoff[SPLIT_COL],
        ).otherwise(split_name)
    return df.withColumn(SPLIT_COL, split_name)


def flag_leaks(df: DataFrame, key: str) -> DataFrame:
    """Add a `leaked` flag for held-out rows whose key also appears in the training set. Scans the input twice."""
    train_keys_df = (
        df.filter(in_split(TRAIN))
        .select(key)
        .distinct()
        .withColumn("_trained", F.lit(True))
    )
    is_leaked = ~in_split(TRAIN) & F.col("_trained").isNotNull()
    return lookup(df, train_keys_df, [key]).select(
        *df.columns, is_leaked.alias("leaked")
    )
