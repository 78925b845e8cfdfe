"""Tests for data mixing: per-source token targets, the knapsack solver and document sampling."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.llm.knapsack import select_for_budget
from leadsieve.llm.mixing import apply_mix, plan_mix
from leadsieve.sources.scratch import stored
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_df

DDL = "doc_id bigint, text string, source string"
RNG = random.Random(1)
SOURCES = ["B", "a", "a", "a", "hot", "hot", "hot", "hot", "é", None]
ROWS = [
    *(
        (doc_id, "word\t" * RNG.randint(1, 40), RNG.choice(SOURCES))
        for doc_id in range(600)
    ),
    *((doc_id, "same size here", "hot") for doc_id in range(600, 900)),
    *[(900, "a repeated row", "hot"), (None, "no id", "a")] * 4,
    (901, None, "a"),
    (902, " \n", "empty"),
    (903, "long " * 3_000, "a"),
]
SETTINGS = {"budget_share": 1.5, "max_epochs": 2, "knapsack_tokens": 200}


def reference_token_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = set()
    while True:
        remaining_budget = budget - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def largest_task_share(df: DataFrame) -> float:
    rows_per_partition = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_df(spark, ROWS, DDL), (3, 1, 2), **SETTINGS)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4),
    st.floats(0, 1),
    st.integers(0, 9),
)
def test_knapsack_matches_brute_force_optimum(histogram, share, seed):
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    budget = int(share * (lengths @ counts))
    sums = {
        int(lengths @ np.array(choice, np.int64))
        for choice in itertools.product(*(range(n + 1) for n in counts))
    }
    quotas = select_for_budget(lengths, counts, budget, seed, reserve=budget)
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert quotas @ lengths == min(sums, key=lambda total: (abs(total - budget), total))


def test_large_budget_is_allocated_exactly_and_proportionally():
    lengths = np.array([*range(1, 3_000), 2_000_000])
    counts = np.array([10**7] * 2_999 + [3])
    budget = int(lengths @ counts) // 3
    quotas = select_for_budget(lengths, counts, budget, seed=0, reserve=10_000)
    assert quotas @ lengths == budget and np.allclose(
        quotas[:-1] / counts[:-1], 1 / 3, atol=1e-3
    )


def test_each_source_meets_its_redistributed_target(plan):
    rows = plan.collect()
    sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").encode().split())
    weights = dict(
        zip(["B", "a", "empty", "hot", "é", None], itertools.cycle((3, 1, 2)))
    )
    targets = reference_token_targets(dict(sizes), weights, 1.5 * sizes.total())

    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.copies <= 2
        sampled_tokens[row.source] += row.size * row.copies
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    assert_rows(
        plan_mix(make_df(spark, ROWS[::-1], DDL, partitions=7), (3, 1, 2), **SETTINGS),
        collect_rows(plan),
    )


def test_mix_contains_planned_copies_of_each_row(spark, plan):
    docs_df = make_df(spark, ROWS, DDL)
    mixed_df = apply_mix(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan.collect() for _ in range(row.copies)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_row_does_not_skew_plan_or_mix(spark):
    duplicates_df = make_df(
        spark, [(1, "always the same", "hot")] * 4_000, DDL, partitions=32
    )
    docs_df = duplicates_df.withColumn(
        "headers", F.create_map(F.lit("name"), F.lit("value"))
    )
    plan_df = plan_mix(docs_df, (1,), **SETTINGS)
    mixed_df = apply_mix(docs_df, plan_df)
    assert_rows(plan_df.groupBy("copies").count(), [(1, 2_000), (2, 2_000)])
    assert mixed_df.count() == 6_000 and mixed_df.dtypes == docs_df.dtypes
    assert largest_task_share(plan_df) < 0.3 and largest_task_share(mixed_df) < 0.3


def test_remainder_copies_are_independent_of_row_order_and_partitioning(spark):
    rows = [(1, "same text", "a", crawl) for crawl in range(20)]
    ddl = f"{DDL}, crawl int"
    docs_df = make_df(spark, rows, ddl)
    reordered_df = make_df(spark, rows[::-1], ddl, partitions=7)
    plan_df = plan_mix(docs_df, (1,), **SETTINGS)
    crawls = collect_rows(apply_mix(docs_df, plan_df).select("crawl"))
    assert Counter(Counter(crawls).values()) == {1: 10, 2: 10}
    assert_rows(apply_mix(reordered_df, plan_df).select("crawl"), crawls)


def test_small_plan_is_applied_without_shuffling_documents(spark):
    docs_df = stored(make_df(spark, ROWS[:100], DDL))
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, (3, 1, 2), **SETTINGS))
    assert (
        "partitioning" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sources_missing_from_weight_mapping_are_excluded(spark):
    plan_df = plan_mix(
        make_df(spark, ROWS, DDL), {"hot": 3, None: 1}, budget_share=0.1, seed=7
    )
    totals = dict(
        collect_rows(
            plan_df.selectExpr("source", "size * copies AS taken")
            .groupBy("source")
            .sum()
        )
    )
    assert abs(totals.pop("hot") - 3 * totals[None]) <= 2 < totals.pop(
        None
    ) and not any(totals.values())
