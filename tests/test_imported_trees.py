"""Tests for imported tree scores and Shapley values against brute-force traversal and feature subset enumeration."""

import math
import random

import pytest

from leadsieve.models import forest as forests
from leadsieve.models import shapley
from leadsieve.models.forest import Forest
from leadsieve.plans import imported_model, inputs_sql
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.schemas import STORED_TREES
from tests import brute_force, made_up
from tests.comparing import assert_rows, connect_duckdb

THRESHOLDS = {name: (0.0, 1.0, 2.0, 3.0) for name in ("a", "b", "c.1", "d")}


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        (row_id, *rng.choices([None, -1, 0, 1, 2, 3, 4], k=4)) for row_id in range(12)
    ]
    return create_literal_df(
        spark, records, "id int, a double, b tinyint, `c.1` bigint, d int"
    )


def make_trees_df(spark, *depths: int):
    rng = random.Random(5)
    trees = [
        {
            "tree_id": depth,
            "nodes": made_up.generate_random_tree(rng, THRESHOLDS, depth),
        }
        for depth in depths
    ]
    return made_up.make_dataframe(spark, STORED_TREES, *trees)


def compute_expected_contributions(
    trees: list, rows: list[dict], key_cols: list[str]
) -> list[tuple]:
    features = sorted({node["feature"] for nodes in trees for node in nodes} - {None})
    base_value = sum(brute_force.tree_value(nodes, {}, ()) for nodes in trees)
    return [
        (
            *(row[name] for name in key_cols),
            feature,
            None if row[feature] is None else float(row[feature]),
            brute_force.shapley_value(trees, row, feature),
            base_value,
        )
        for row in rows
        for feature in features
    ]


@pytest.mark.parametrize(
    "depths",
    [(0, 1, 3, 5), (10,), (0,), ()],
    ids=["shallow", "deep", "one leaf", "no tree"],
)
def test_scores_and_contributions_match_brute_force(spark, rows, depths):
    trees_df = make_trees_df(spark, *depths)
    forest = Forest.from_table(trees_df)
    trees = [row.nodes for row in trees_df.collect()]
    records = rows.collect()
    assert_rows(
        shapley.feature_contributions(rows, forest, ["id"]),
        compute_expected_contributions(trees, records, ["id"]),
    )
    margins = {
        row.id: sum(brute_force.tree_value(nodes, row, rows.columns) for nodes in trees)
        for row in records
    }
    expected = [
        (row_id, 1 / (1 + math.exp(-margin)), int(margin > 0))
        for row_id, margin in margins.items()
    ]
    assert_rows(
        forest.score(rows).select("id", "payment_proba", "predicted_paid"), expected
    )


def test_missing_feature_error_includes_feature_name(spark, rows):
    with pytest.raises(ValueError, match=r"c\.1"):
        Forest.from_table(make_trees_df(spark, 5)).score(rows.drop("c.1"))


def test_rejects_model_exceeding_node_limit(spark, monkeypatch):
    monkeypatch.setattr(forests, "MOST_NODES", 2)
    with pytest.raises(ValueError, match="nodes"):
        Forest.from_table(make_trees_df(spark, 1))


def test_feature_table_contributions_and_summary_match_brute_force(
    spark, dirty_folder, dirty_tables
):
    trees = dirty_tables["stored_trees"]["nodes"].to_pylist()
    feature_rows = (
        connect_duckdb(dirty_folder)
        .sql(inputs_sql.HISTORICAL_FEATURES)
        .to_arrow_table()
        .to_pylist()
    )
    expected = compute_expected_contributions(trees, feature_rows, ["id", "teacher_id"])
    assert_rows(imported_model.tree_contributions(spark, dirty_folder), expected)

    summary = []
    for feature in {row[2] for row in expected}:
        values = [row[4] for row in expected if row[2] == feature]
        count = len(values)
        summary.append(
            (
                feature,
                count,
                sum(map(abs, values)) / count,
                sum(values) / count,
                min(values),
                max(values),
            )
        )
    ranked = enumerate(sorted(summary, key=lambda row: -row[2]), 1)
    expected_summary = [(feature, rank, *stats) for rank, (feature, *stats) in ranked]
    assert_rows(
        imported_model.contribution_summary(spark, dirty_folder), expected_summary
    )
