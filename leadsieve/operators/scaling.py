"""Standardization of scalar columns by mean and population standard deviation, ignoring nulls.

Spark ML's StandardScaler requires vectors without missing values and uses the sample standard deviation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsieve.functions.columns import double_literal, name_at, quoted
from leadsieve.operators.stacking import stack_numbers

_PARTIAL_STATS_SCHEMA = "position int, count bigint, mean double, variance double, least double, greatest double"


def feature_statistics(
    rows: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the count, mean and population standard deviation of each feature's non-null values in one pass.

    `weight` names a frequency weight column. Spark has no weighted variance, so statistics are computed per distinct
    weight and then pooled. Weights that sum to n have at most sqrt(2n) distinct values.
    """
    value = F.col("value")
    partial_stats_df = (
        stack_numbers(rows, features, weight)
        .groupBy("position", "weight")
        .agg(
            (F.count(value) * F.col("weight")).alias("count"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    return _merge_partial_stats(partial_stats_df, features)


def _compute_partial_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial statistics per batch and non-empty column. This is much faster than aggregating unpivoted rows."""
    for batch in batches:
        partial_stats = [
            (
                np.int32(position),
                len(values),
                values.mean(),
                values.var(),
                values.min(),
                values.max(),
            )
            for position, values in enumerate(
                column.drop_null().to_numpy() for column in batch.columns
            )
            if len(values)
        ]
        if partial_stats:
            yield pa.record_batch(
                list(map(pa.array, zip(*partial_stats))),
                names=_PARTIAL_STATS_SCHEMA.split()[::2],
            )


def _merge_partial_stats(
    partial_stats_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Merge partial statistics into one row per feature."""
    mean, count = F.col("mean"), F.col("count")
    feature_window = Window.partitionBy("position")
    pooled_df = partial_stats_df.withColumn(
        "center",
        F.try_divide(
            F.sum(count * mean).over(feature_window), F.sum(count).over(feature_window)
        ),
    )
    variance = F.try_divide(
        F.sum(count * (F.col("variance") + (mean - F.col("center")) ** 2)), F.sum(count)
    )
    # Rounding error can give a constant column a standard deviation of 1e-17, which scaling would amplify.
    is_constant = F.min("least") == F.max("greatest")
    stats_df = pooled_df.groupBy("position").agg(
        F.sum(count).alias("value_count"),
        F.when(is_constant, F.min("least"))
        .otherwise(F.min("center"))
        .alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("std_value"),
    )
    return stats_df.select(
        name_at(features).alias("feature"), "value_count", "mean_value", "std_value"
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler holding the mean and standard deviation of each feature."""

    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def from_statistics(cls, stats_df: DataFrame) -> "Scaler":
        """Build a scaler from a computed or persisted table with the `feature_statistics` schema."""
        return cls(
            {row.feature: (row.mean_value, row.std_value) for row in stats_df.collect()}
        )

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler by computing each feature's mean and standard deviation."""
        numeric_df = rows.selectExpr(
            *(
                f"double({quoted(name)}) AS _{index}"
                for index, name in enumerate(features)
            )
        )
        fitted = cls.from_statistics(
            _merge_partial_stats(
                numeric_df.mapInArrow(_compute_partial_stats, _PARTIAL_STATS_SCHEMA),
                features,
            )
        )
        return cls(dict.fromkeys(features, (None, None)) | fitted.moments)

    def scaled_sql(self, feature: str) -> str:
        """Return SQL for the standardized value. Nulls are preserved, and a zero-variance feature maps to 0."""
        mean, std = self.moments[feature]
        if not std:
            return f"nvl2({quoted(feature)}, 0D, NULL)"
        return (
            f"({quoted(feature)} - {double_literal(mean)}) * {double_literal(1 / std)}"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Standardize the features in place and pass all other columns through."""
        exprs = (
            self.scaled_sql(name) if name in self.moments else quoted(name)
            for name in rows.columns
        )
        return rows.selectExpr(
            *(f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, rows.columns))
        )
