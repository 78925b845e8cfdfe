"""Tests for efficient encoding of wide training rows on any Spark session."""

from dataclasses import replace

import pytest
from leadsieve.operators.splitting import SPLIT_COL
from leadsieve.rules import LABEL, NUMERIC_FEATURES
from leadsieve.session import wide_rows_unfused
from leadsieve.sources.scratch import stored

ROWS, TRAINING_ROWS = 18_000, 13_500


@pytest.fixture(scope="module")
def numeric_rows(spark):
    """Return synthetic feature rows, each appearing twice."""
    feature_exprs = (
        f"hash(id, {n}) % {2 + n * n} AS {name}"
        for n, name in enumerate(NUMERIC_FEATURES)
    )
    label_expr = f"tinyint(id % 3 = 0) AS {LABEL}"
    split_expr = f"IF(id % 4 = 0, 'valid', 'train') AS {SPLIT_COL}"
    df = spark.range(ROWS, numPartitions=2).selectExpr("id DIV 2 AS id")
    return stored(
        df.selectExpr(
            "id",
            "id AS teacher_id",
            "'' AS contact_result",
            label_expr,
            split_expr,
            *feature_exprs,
        )
    )


def test_codegen_max_fields_is_restored_on_exit_and_respects_user_setting(
    spark, fused_fields, configure
):
    with pytest.raises(ValueError, match="20"), wide_rows_unfused(spark):
        with wide_rows_unfused(spark):
            pass
        raise ValueError(fused_fields())
    assert fused_fields() == 100
    configure("spark.sql.codegen.maxFields", "70")
    with wide_rows_unfused(spark):
        assert fused_fields() == 70
    assert fused_fields() == 70
