"""Test profiling operations that SQL cannot express (duplicate columns, samples, estimates) against exact counts."""

import random
from collections import Counter

import numpy as np
import pytest

from leadsieve.operators import sketches
from leadsieve.operators.profile import column_profile
from leadsieve.operators.sampling import draw_rows
from leadsieve.operators.twins import drop_duplicate_columns, find_equal_column_groups
from leadsieve.plans import (
    duplicates,
    exploration,
    inputs_sql,
    profiling,
    profiling_sql,
)
from leadsieve.rules import NUMERIC_FEATURES
from leadsieve.sources.literals import create_literal_df
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql


def test_drops_only_suffixed_duplicate_columns(spark):
    schema = "id int, a int, `a.1` double, b int, c int, d int, `d.1` int, `e.1` string, f__1 string"
    df = create_literal_df(
        spark,
        [(1, 5, 5.0, 2, 2, 3, 3, "5", "5"), (2, None, None, 4, 4, 6, 7, None, None)],
        schema,
    )
    assert sorted(find_equal_column_groups(df, "id")) == [
        ["a", "a.1"],
        ["b", "c"],
        ["e.1", "f__1"],
    ]
    assert drop_duplicate_columns(df, "id").columns == ["id", "a", "b", "c", "d", "d.1"]


def test_columns_with_colliding_fingerprints_are_compared_by_value(spark):
    big = 2**53
    rows = [
        (1, big, big + 1, float(big), big + 1, 1, 2, None, None),
        (1, 0, 0, -0.0, 0, 2, 1, None, None),
    ]
    schema = "id int, a bigint, b bigint, c double, d bigint, e int, f int, no_text string, no_number int"
    groups = find_equal_column_groups(create_literal_df(spark, rows, schema), "id")
    assert sorted(groups) == [["a", "c"], ["b", "d"], ["no_text", "no_number"]]


def test_drops_duplicate_teacher_columns_and_preserves_row_count(
    spark, dirty_folder, dirty_tables
):
    teachers_df = duplicates.teachers_without_repeated_columns(spark, dirty_folder)
    source = dirty_tables["teachers_info"]
    assert set(source.column_names) - set(teachers_df.columns) == {
        "rating.1",
        "review_num__1",
    }
    assert teachers_df.count() == source.num_rows


def test_sample_depends_on_data_and_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, NULL, 'note') AS note")
    sample = collect_rows(draw_rows(df, 3))
    assert sorted(draw_number for draw_number, _, _ in sample) == [1, 2, 3]
    assert_rows(draw_rows(df.repartition(5).sortWithinPartitions("note"), 3), sample)
    assert set(collect_rows(draw_rows(df, 3, seed=1))) != set(sample)


def test_duplicate_rows_are_sampled_independently(spark):
    half_duplicates_df = spark.range(2_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS value"
    )
    sample_counts = Counter(
        value for _, value in collect_rows(draw_rows(half_duplicates_df, 400))
    )
    assert 160 < sample_counts.pop(-1) < 240
    assert set(sample_counts.values()) == {1}


def test_sample_larger_than_table_returns_all_rows(spark, dirty_folder, dirty_tables):
    links = dirty_tables["suitable_teachers"]
    sample_df = profiling.sample_rows(spark, dirty_folder, count=links.num_rows + 5)
    assert_rows(
        sample_df.drop("draw_number"),
        [tuple(row.values()) for row in links.to_pylist()],
    )


def test_distinct_estimates_are_within_tolerance_and_non_null_counts_are_exact(
    spark, dirty_folder
):
    exact_sql = f"""
        SELECT table_name, column_name, filled_count, distinct_count
        FROM ({profiling_sql.DISTINCT_COUNTS}) JOIN ({profiling_sql.TABLE_PROFILE}) USING (table_name, column_name)"""
    estimates = profiling.distinct_counts_approx(spark, dirty_folder).toPandas()
    merged = estimates.merge(run_sql(dirty_folder, exact_sql), how="outer")
    assert (
        abs(merged.distinct_estimate - merged.distinct_count)
        <= 0.02 * merged.distinct_count
    ).all()


def test_distinct_estimates_are_within_tolerance_when_cardinality_exceeds_sketch_size(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "id", "string(id % 70000) AS text", "id / 7 AS number"
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in sketches.estimate_distinct_counts(df).collect()
    }
    assert estimates == pytest.approx(
        {"id": 300_000, "text": 70_000, "number": 300_000}, rel=0.03
    )


@pytest.mark.usefixtures("as_if_large")
def test_feature_quartiles_match_joined_rows(spark, dirty_folder):
    features = run_sql(dirty_folder, inputs_sql.HISTORICAL_FEATURES)
    expected = []
    for name in NUMERIC_FEATURES:
        values = features[name].dropna().to_numpy(float)
        quantiles = (
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
            if len(values)
            else [None] * 5
        )
        expected.append((name, len(values), *quantiles))
    assert_rows(profiling.quartiles_approx(spark, dirty_folder), expected)


def test_estimated_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(100_001).selectExpr("id", "double(NULL) AS nothing")
    expected = [
        ("id", 100_001, 0.0, 25_000.0, 50_000.0, 75_000.0, 100_000.0),
        ("nothing", 0, *[None] * 5),
    ]
    assert_rows(sketches.estimate_quartiles(df, df.columns), expected, tolerance=0.001)


def test_finds_frequent_values_among_many_rare_notes(spark):
    counts = {"": 9_000, "no answer": 400, "No answer": 125, "rare": 55} | {
        f"note {n}": 1 for n in range(50_000)
    }
    notes = list(Counter(counts).elements())
    df = create_literal_df(
        spark,
        zip(random.Random(1).sample(notes, len(notes)) + [None] * 9_000),
        "note string",
    )
    frequent_rows = sketches.frequent_values(df, "note", 0.002).collect()
    assert {row.note for row in frequent_rows} == {"", "no answer", "No answer"}
    assert all(row.total == len(notes) for row in frequent_rows)
    assert all(
        abs(row.count_estimate - counts[row.note]) <= 0.0005 * len(notes)
        for row in frequent_rows
    )


def test_low_cardinality_notes_are_counted_exactly(spark, dirty_folder):
    exact_sql = """
        SELECT contact_result, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_notes
        FROM suitable_teachers WHERE contact_result IS NOT NULL GROUP BY contact_result"""
    assert_matches_sql(
        profiling.frequent_notes_approx(spark, dirty_folder), dirty_folder, exact_sql
    )


def test_exploration_writes_every_listed_report(spark, dirty_folder, tmp_path):
    manifest = exploration.exploration_report(
        spark, dirty_folder, str(tmp_path)
    ).collect()
    assert len(manifest) > 20
    for entry in manifest:
        report = run_sql(
            dirty_folder, f"FROM '{tmp_path / entry.section / entry.report}/*.parquet'"
        )
        assert (len(report), ",".join(report.columns)) == (
            entry.row_count,
            entry.column_names,
        )
        assert entry.row_count > 0
    profile_df = spark.read.parquet(str(tmp_path / "raw_tables" / "table_profile"))
    assert_matches_sql(profile_df, dirty_folder, profiling_sql.TABLE_PROFILE)
