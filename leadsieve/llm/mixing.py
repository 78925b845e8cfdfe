"""Mix sources to target weights by sampling whole documents to fill each source's token budget."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import double_array
from leadsieve.llm.knapsack import select_for_budget
from leadsieve.llm.tables import Materializer, working_tables
from leadsieve.operators.joins import lookup
from leadsieve.operators.ranking import add_running_totals, add_group_ranks
from leadsieve.operators.unions import union_all
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.scratch import stored

Weights = Mapping[str | None, float] | Sequence[float]

# Non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', string(source)), '1') AS source_key"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
    knapsack_tokens: int = 1 << 14,
) -> DataFrame:
    """Return a sampling plan per row: `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `draw`.

    The budget is `budget_share` times the corpus size, split across sources by `weights`: either a mapping, where
    unlisted sources have weight 0, or a sequence cycled over the sources in code point order. Each `target` is capped
    at `max_epochs` times its source's size, and the excess is redistributed by weight. `size` is an expression for a
    document's token count and defaults to the number of words separated by ASCII whitespace.

    Each source is repeated for as many full epochs as its target allows. For the remainder, documents are counted by
    exact size, `select_for_budget` sets a quota per size, and those with the lowest seeded `draw` are selected. Only
    the counts are collected per source and ranking uses range partitioning, so skew in sources, sizes or duplicate
    rows is tolerated. Results are deterministic regardless of input partitioning.

    A null `source` is treated as a separate source and sorts last. Null or empty text has size 0 and is included only
    in full epochs. Documents are never truncated. Every row counts as a document, including duplicate rows and rows
    with a null ID; `copies` may differ by one between duplicate rows.
    """
    size = (
        F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
        if size is None
        else size
    )
    doc_sizes = documents.select(
        "doc_id",
        "source",
        F.expr(_SOURCE_KEY),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        _sampling_hash(seed).alias("draw"),
    )

    def compute_source_quotas(size_counts: pa.Table) -> pa.Table:
        size_counts = size_counts.sort_by("size")
        lengths = size_counts["size"].to_numpy()
        counts = size_counts["count"].to_numpy()
        epochs, remainder = divmod(
            round(size_counts["target"][0].as_py()),
            max(size_counts["source_size"][0].as_py(), 1),
        )
        quotas = np.zeros(len(size_counts), np.int64)
        non_empty = lengths > 0
        quotas[non_empty] = select_for_budget(
            lengths[non_empty], counts[non_empty], remainder, seed, knapsack_tokens
        )
        return size_counts.append_column(
            "epochs", [np.full(len(size_counts), epochs)]
        ).append_column("quota", [quotas])

    with working_tables(documents.sparkSession) as materialize:
        doc_sizes = materialize(_with_serial_numbers(doc_sizes))
        histogram = materialize(doc_sizes.groupBy("source_key", "size").count())
        sources = histogram.groupBy("source_key").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        targets = _compute_capped_targets(
            _with_source_weights(sources, weights),
            budget_share,
            max_epochs,
            materialize,
        )
        size_counts = histogram.join(targets, "source_key")
        schema = "source_key string, size long, count long, source_size long, target double, epochs long, quota long"
        quotas = materialize(
            size_counts.groupBy("source_key")
            .applyInArrow(compute_source_quotas, schema)
            .drop("count")
        )

        # Avoid a skewed join: each quota row sorts after its documents, which receive its values as group totals.
        sort_order = [F.asc_nulls_last("draw"), "doc_id", "serial"]
        total_cols = ["source_size", "target", "epochs", "quota"]
        ranked = add_group_ranks(
            union_all([doc_sizes, quotas]),
            ["source_key", "size"],
            sort_order,
            total_cols,
        )
    return ranked.filter("draw IS NOT NULL").selectExpr(
        "doc_id",
        "source",
        "size",
        "total_source_size AS source_size",
        "total_target AS target",
        "int(total_epochs) + int(place <= total_quota) AS copies",
        "draw",
    )


def apply_mix(documents: DataFrame, plan: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate each row, with all its columns, according to a plan built from the same documents and seed.

    Texts are shuffled only if the plan is too large to broadcast. Rows with the same ID, source and text share a
    `draw` and split its copies evenly. The remainder is assigned by a hash of the full row, so it is deterministic.
    """
    keyed_rows = documents.select(
        F.struct("*").alias("row"), _sampling_hash(seed).alias("draw")
    )
    draws = stored(plan.select("draw", "copies"))
    agg_exprs = F.expr("int(sum(copies) DIV count(*)) AS even"), F.expr(
        "sum(copies) % count(*) AS left_over"
    )
    copy_counts = stored(draws.groupBy("draw").agg(*agg_exprs))

    def join_rows(selected_draws: DataFrame) -> DataFrame:
        return lookup(
            keyed_rows,
            selected_draws,
            ["draw"],
            "inner",
            row_keys=draws,
            dealt_by=F.spark_partition_id(),
        )

    mixed = (
        join_rows(copy_counts.filter("even > 0"))
        .selectExpr("row", "explode(array_repeat(0, even))")
        .select("row.*")
    )
    remainders = copy_counts.filter("left_over > 0")
    if remainders.isEmpty():
        return mixed
    candidates = stored(
        _with_serial_numbers(join_rows(remainders)).withColumn(
            "content", F.xxhash64(F.col("row").cast("string"))
        )
    )
    return mixed.union(
        add_group_ranks(candidates, ["draw"], ["content", "serial"])
        .filter("place <= left_over")
        .select("row.*")
    )


def _with_serial_numbers(df: DataFrame) -> DataFrame:
    """Add a unique `serial` so range partitioning can split identical rows. Materialize the result to keep it stable."""
    return df.withColumn("serial", F.monotonically_increasing_id())


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.isnull("source"), "source", "text")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.selectExpr(_SOURCE_KEY, "weight"), "source_key", "left"
        ).fillna(0.0, ["weight"])
    weight_index = ((F.col("place") - 1) % len(values)).cast("int")
    return add_group_ranks(sources, [], ["source_key"]).select(
        *sources.columns, double_array(values)[weight_index].alias("weight")
    )


def _compute_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int, materialize: Materializer
) -> DataFrame:
    """Allocate the budget by water-filling: each target is the lesser of its cap and its weight times a common scale.

    Sources reach their caps in order of size per unit weight. Capping only the sources before a given one implies a
    scale, and the correct scale is the maximum of these, so the excess is redistributed without iterating.
    """
    sort_order = [F.try_divide("source_size", "weight").asc_nulls_last(), "source_key"]
    running_totals = materialize(
        add_running_totals(sources, [], sort_order, ["source_size", "weight"])
    )
    capped_tokens = max_epochs * (F.col("running_source_size") - F.col("source_size"))
    uncapped_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    implied_scale = (
        budget_share * F.col("total_source_size") - capped_tokens
    ) / uncapped_weight
    scale = (
        running_totals.filter("weight > 0").agg(F.max(implied_scale)).first()[0] or 0.0
    )
    target = F.least(F.col("weight") * scale, F.col("source_size") * float(max_epochs))
    return running_totals.select("source_key", "source_size", target.alias("target"))
