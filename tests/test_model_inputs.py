"""Tests for dataset splits, feature scaling and persisted vocabularies."""

import math

import pandas as pd
import pytest

from leadsieve.operators.scaling import Scaler, feature_statistics
from leadsieve.operators.splitting import (
    SPLIT_COL,
    SplitConfig,
    split_by_key,
    stratified_split,
)
from leadsieve.plans import inputs_sql, model_inputs, model_inputs_sql
from leadsieve.rules import LABEL
from leadsieve.sources.literals import create_literal_df
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows, collect_rows


def assert_stratified_split_sizes(pdf: pd.DataFrame) -> None:
    for _, stratum in pdf.groupby(LABEL):
        test_size = math.ceil(len(stratum) / 10)
        valid_size = math.ceil((len(stratum) - test_size) / 5)
        sizes = [
            (stratum[SPLIT_COL] == name).sum() for name in ("test", "valid", "train")
        ]
        assert sizes == [test_size, valid_size, len(stratum) - test_size - valid_size]


@pytest.mark.usefixtures("as_if_large")
def test_split_has_exact_sizes_and_depends_only_on_data_and_seed(spark):
    df = spark.range(1_001).selectExpr("id", f"tinyint(id % 10 = 0) AS {LABEL}")
    split_df = stratified_split(df, LABEL, ["id"], df.columns)
    pdf = split_df.toPandas()
    assert_stratified_split_sizes(pdf)
    assert pdf.id[pdf[SPLIT_COL] == "test"].mean() == pytest.approx(500, abs=100)
    assert_rows(
        split_by_key(df.union(df).repartition(3), LABEL, "id"),
        collect_rows(split_df) * 2,
    )
    assert set(
        collect_rows(
            stratified_split(df, LABEL, ["id"], df.columns, SplitConfig(seed=1))
        )
    ) != set(collect_rows(split_df))


def test_order_split_covers_feature_table(spark, dirty_folder):
    split_df = model_inputs.split_orders(spark, dirty_folder)
    expected_sql = f"SELECT id, {LABEL}, count(*) AS feature_rows FROM ({inputs_sql.HISTORICAL_FEATURES}) GROUP BY ALL"
    assert_matches_sql(split_df.drop(SPLIT_COL), dirty_folder, expected_sql)
    assert_stratified_split_sizes(split_df.toPandas())


@pytest.mark.usefixtures("as_if_large")
def test_row_split_flags_holdout_rows_of_training_orders_as_leaked(spark, dirty_folder):
    split_df = model_inputs.split_feature_rows(spark, dirty_folder)
    expected_sql = f"SELECT id, teacher_id, contact_result, {LABEL} FROM ({inputs_sql.HISTORICAL_FEATURES})"
    assert_matches_sql(split_df.drop(SPLIT_COL, "leaked"), dirty_folder, expected_sql)
    pdf = split_df.toPandas()
    assert_stratified_split_sizes(pdf)
    is_train = pdf[SPLIT_COL] == "train"
    assert (
        pdf.leaked.any()
        and (pdf.leaked == (~is_train & pdf.id.isin(pdf.id[is_train]))).all()
    )


def test_scaling_uses_population_stddev_and_preserves_nulls(spark):
    rows = [("a", 1, 0.1, None), ("b", 3, 0.1, None), ("c", None, 0.1, None)]
    df = create_literal_df(
        spark, rows, "name string, varied int, constant double, empty double"
    )
    scaler = Scaler.fit(df, df.columns[1:])
    assert_rows(
        scaler.transform(df),
        [("a", -1.0, 0.0, None), ("b", 1.0, 0.0, None), ("c", None, 0.0, None)],
    )


def test_weighted_statistics_are_numerically_stable_for_large_values(spark):
    df = create_literal_df(
        spark,
        [(1e12, 3), (1e12 + 4, 1), (-5.0, 0), (None, 7)],
        "x double, weight bigint",
    )
    assert_rows(
        feature_statistics(df, ["x"], "weight"),
        [("x", 4, 1e12 + 1, math.sqrt(3))],
        tolerance=1e-14,
    )


def test_persisted_statistics_and_vocabulary_work_without_order_history(
    spark, dirty_folder, dirty_tables, tmp_path
):
    statistics_path = str(tmp_path / "statistics")
    vocabulary_path = str(tmp_path / "vocabulary")
    model_inputs.scaler_statistics(spark, dirty_folder, statistics_path)
    model_inputs.text_vocabulary(spark, dirty_folder, vocabulary_path)
    tables_without_history = {
        name: table for name, table in dirty_tables.items() if name != "lesson_orders"
    }
    folder = made_up.write_export(tmp_path / "new", tables_without_history)

    features_df = model_inputs.assemble_incoming_features(
        spark, folder, statistics_path
    )
    assert_matches_sql(
        features_df, dirty_folder, model_inputs_sql.INCOMING_FEATURE_ARRAYS
    )
    terms_df = model_inputs.encode_text_terms(spark, folder, vocabulary_path)
    assert_matches_sql(terms_df, dirty_folder, model_inputs_sql.ENCODED_TEXTS)
