"""Resolve parent chains by pointer jumping, in O(log n) iterations for a longest chain of length n."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.operators.joins import lookup, split_by_key_bitmap
from leadsieve.operators.unions import union_all
from leadsieve.sources.scratch import stored
from leadsieve.sources.sizes import source_fits_broadcast


def resolve_parent_chains(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Follow each integer key's parent chain to its end, returning the `outcome`, `end_id` and number of `hops`.

    A key is a root if any of its rows has a null parent; otherwise its smallest parent is used. The outcome is 'root'
    if the chain reaches a root, 'orphan' if it reaches a key missing from the table, or 'cycle' if it never terminates,
    in which case `end_id` and `hops` are null.

    Each iteration extends every unresolved walk by the full walk of the key it has reached, doubling its length. If any
    walk can still terminate, the one closest to its end does, so an iteration that resolves none leaves only cycles.
    """
    is_root = F.bool_or(F.col(parent_col).isNull())
    walks_df, unresolved_count = _materialize_and_count_unresolved(
        df.groupBy(F.col(key).alias("id")).agg(
            F.when(is_root, True).alias("ended_at_root"),
            F.when(is_root, F.min(key)).otherwise(F.min(parent_col)).alias("end_id"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("hops"),
        )
    )
    resolved_df = walks_df.filter(~_is_unresolved())
    unresolved_df = walks_df.filter(_is_unresolved())
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        walks_df, unresolved_count = _materialize_and_count_unresolved(
            _extend_walks(unresolved_df, resolved_df.unionByName(unresolved_df))
        )
        resolved_df = resolved_df.unionByName(walks_df.filter(~_is_unresolved()))
        unresolved_df = walks_df.filter(_is_unresolved())

    outcomes_df = resolved_df.selectExpr(
        "id", "IF(ended_at_root, 'root', 'orphan') AS outcome", "end_id", "hops"
    )
    cycles_df = unresolved_df.select("id", F.lit("cycle").alias("outcome"))
    return union_all([outcomes_df, cycles_df]).withColumnRenamed("id", key)


def _is_unresolved() -> Column:
    return F.col("ended_at_root").isNull()


def _extend_walks(unresolved_df: DataFrame, all_walks_df: DataFrame) -> DataFrame:
    frontier_df = unresolved_df.selectExpr("id", "end_id AS reached", "hops")
    successors_df = all_walks_df.selectExpr(
        "id AS reached", "ended_at_root", "end_id", "hops AS further_hops"
    )
    if not source_fits_broadcast(successors_df):
        # Few walks remain unresolved after the first iterations, so prune the keys they don't reach before the shuffle.
        successors_df, _ = split_by_key_bitmap(successors_df, frontier_df, "reached")
    return lookup(frontier_df, successors_df, ["reached"]).selectExpr(
        "id",
        "IF(end_id IS NULL, false, ended_at_root) AS ended_at_root",
        "coalesce(end_id, reached) AS end_id",
        "hops + coalesce(further_hops, 0) AS hops",
    )


def _materialize_and_count_unresolved(walks_df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = stored(walks_df)
    return materialized_df, materialized_df.filter(_is_unresolved()).count()
