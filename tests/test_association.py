"""Tests for chi-square and phi-K against brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from leadsieve.functions.phik import solve_correlations
from leadsieve.operators.association import phik_matrix, find_redundant_columns
from leadsieve.plans import association, inputs_sql
from leadsieve.sources.literals import create_literal_df
from leadsieve.sources.schemas import TEACHERS
from tests import brute_force
from tests.comparing import assert_rows, run_sql

ORDER_NUMERIC_COLUMNS_SQL = (
    f"SELECT * EXCLUDE (id, purpose) FROM ({inputs_sql.PREPARED_ORDERS})"
)
FEATURE_NUMERIC_COLUMNS_SQL = f"SELECT * EXCLUDE (id, teacher_id, purpose, contact_result) FROM ({inputs_sql.HISTORICAL_FEATURES})"
TEACHER_NUMERIC_COLUMNS_SQL = f"""
    FROM ({inputs_sql.PREPARED_TEACHERS})
    JOIN (SELECT id, rating_for_users_yesterday FROM ({inputs_sql.DISTINCT_TEACHERS})) USING (id)"""


def compute_expected_matrix(numeric_pdf: pd.DataFrame) -> list[tuple]:
    bins = {
        name: brute_force.equal_width_bins(numeric_pdf[name].to_numpy(float))
        for name in numeric_pdf
    }
    matrix = []
    for a, b in combinations(sorted(bins), 2):
        count, n_rows, n_cols, chi2 = brute_force.chi_square(bins[a], bins[b])
        phi_k = None
        if chi2 is not None:
            dof = (n_rows - 1) * (n_cols - 1)
            strength = (
                0.0
                if chi2 <= dof + 1e-9
                else (chi2 - dof) / (count * (min(n_rows, n_cols) - 1) - dof)
            )
            in_range = 0 < strength <= 1 - 1e-9
            phi_k = float(
                solve_correlations(np.array([strength]), n_rows, n_cols)[0]
                if in_range
                else round(strength)
            )
        matrix.append((a, b, count, phi_k))
    return matrix


@pytest.mark.parametrize(
    ("rows", "columns"), [(2, 2), (2, 3), (3, 3), (2, 10), (4, 7), (9, 10), (10, 10)]
)
def test_solver_returns_smallest_correlation_reaching_target_distance(rows, columns):
    strengths = np.array([1e-6, 0.01, 0.3, 0.7, 0.95])
    max_dist = brute_force.normal_grid_distance(1.0, rows, columns)
    for strength, correlation in zip(
        strengths, solve_correlations(strengths, rows, columns)
    ):
        assert brute_force.normal_grid_distance(
            correlation, rows, columns
        ) == pytest.approx(strength * max_dist, 1e-4)
        assert (
            brute_force.normal_grid_distance(0.99 * correlation, rows, columns)
            < strength * max_dist
        )


def test_phi_k_detects_nonlinear_dependence_and_ignores_noise(spark):
    df = spark.range(2_000).selectExpr(
        "id % 10 AS x", "pow(x - 4.5, 2) AS square", "id DIV 10 AS other", "1 AS flat"
    )
    phi_k = {
        (row.column_a, row.column_b): row.phi_k
        for row in phik_matrix(df, df.columns).collect()
    }
    assert (phi_k["square", "x"], phi_k["other", "x"], phi_k["flat", "x"]) == (
        1.0,
        0.0,
        None,
    )


def test_phi_k_approximates_correlation_of_bivariate_normal(spark):
    samples = np.random.default_rng(1).multivariate_normal(
        [0, 0], [[1, 0.6], [0.6, 1]], 20_000
    )
    df = create_literal_df(spark, samples.tolist(), "x double, y double")
    assert phik_matrix(df, ["x", "y"]).first().phi_k == pytest.approx(0.6, abs=0.06)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "numbers"),
    [
        pytest.param(
            association.association_orders, ORDER_NUMERIC_COLUMNS_SQL, id="orders"
        ),
        pytest.param(
            association.association_teachers, TEACHER_NUMERIC_COLUMNS_SQL, id="teachers"
        ),
        pytest.param(
            association.association_features, FEATURE_NUMERIC_COLUMNS_SQL, id="features"
        ),
    ],
)
def test_matrices_match_pairwise_brute_force(spark, dirty_folder, job, numbers):
    assert_rows(
        job(spark, dirty_folder),
        compute_expected_matrix(run_sql(dirty_folder, numbers)),
        tolerance=1e-7,
    )


def test_redundant_column_maps_to_earliest_correlated_column(spark):
    pairs = [
        ("a", "z", 0.96),
        ("a", "m", 0.99),
        ("m", "z", 0.95),
        ("b", "z", None),
        ("b", "m", 0.94),
        ("b", "id", 1.0),
    ]
    matrix = create_literal_df(
        spark, pairs, "column_a string, column_b string, phi_k double"
    )
    expected = [
        ("z", False, None, None),
        ("m", True, "z", 0.95),
        ("a", True, "z", 0.96),
        ("b", False, None, None),
    ]
    assert_rows(find_redundant_columns(matrix, ["z", "m", "a", "b"], 0.95), expected)


def test_pruning_follows_export_column_order(spark, medium_folder):
    teachers = run_sql(medium_folder, TEACHER_NUMERIC_COLUMNS_SQL)
    columns = [name for name in (*TEACHERS.columns, "has_photo") if name in teachers]
    correlated_pairs = [
        pair
        for *pair, _, phi_k in compute_expected_matrix(teachers.drop(columns="id"))
        if (phi_k or 0) >= 0.95
    ]
    dropped = {max(pair, key=columns.index) for pair in correlated_pairs}
    assert "rating_for_users_yesterday" in dropped

    report_df = association.prune_correlated(spark, medium_folder).select(
        "column_name", "dropped"
    )
    assert_rows(report_df, [(name, name in dropped) for name in columns[1:]])
    pruned_df = association.teachers_without_redundant_attributes(spark, medium_folder)
    assert (pruned_df.columns, pruned_df.count()) == (
        [name for name in columns if name not in dropped],
        len(teachers),
    )
