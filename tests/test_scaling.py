"""Test fitting a scaler on wide-format data."""

import pytest

from leadsieve.operators import scaling
from leadsieve.operators.scaling import Scaler, feature_statistics


@pytest.mark.usefixtures("as_if_large")
def test_scaler_fits_without_unpivoting(spark, monkeypatch):
    column_exprs = (
        "id AS `a.1`",
        "1e9 + id % 7 AS large",
        "0.1D AS constant",
        "IF(id > 400, id, NULL) AS gaps",
    )
    df = spark.range(500, numPartitions=3).selectExpr(
        *column_exprs, "double(NULL) AS empty"
    )
    expected = Scaler.from_statistics(feature_statistics(df, df.columns)).moments
    monkeypatch.delattr(scaling, "stack_numbers")
    moments = Scaler.fit(df, df.columns).moments
    assert moments.pop("empty") == expected.pop("empty") == (None, None)
    assert moments == {
        name: pytest.approx(pair, rel=1e-7) for name, pair in expected.items()
    }
    assert moments["constant"] == (0.1, 0.0)
