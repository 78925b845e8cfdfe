"""Encode feature rows as classifier input vectors. All stages are built into Spark ML, so they load anywhere.

The vector holds the standardized numeric features sorted by name, followed by one score per text column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.models.text_scores import INPUT_PREFIX, TextScore, TextStages
from leadsieve.operators.scaling import Scaler
from leadsieve.rules import NUMERIC_FEATURES
from leadsieve.session import run_concurrently

VECTOR_COL = "_features"
# The feature vector as an array column, which converts to NumPy without allocating an object per row.
VALUES_COL = "_values"


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing state: the numeric scaler and a scoring model for each text column."""

    scaler: Scaler
    text_scores: Mapping[str, TextScore]

    @classmethod
    def fit(
        cls, train_df: DataFrame, text_columns: Sequence[str], term_buckets: int
    ) -> "Encoding":
        """Fit the scaler and the text scoring models on the training data."""
        jobs = {
            name: partial(TextScore.fit, train_df, name, term_buckets)
            for name in text_columns
        }
        fitted = run_concurrently(
            train_df.sparkSession,
            jobs | {"scaler": partial(Scaler.fit, train_df, NUMERIC_FEATURES)},
        )
        return cls(fitted.pop("scaler"), fitted)

    def numbers(self) -> Column:
        """Return the standardized numeric features as an array, matching the vector's values and order."""
        return F.expr(
            f"array({', '.join(map(self._input_sql, sorted(NUMERIC_FEATURES)))})"
        )

    def pipeline(self, text_columns: Sequence[str]) -> PipelineModel:
        """Build a pipeline that assembles the numeric features and the scores of `text_columns` into a vector."""
        numeric_cols = sorted(NUMERIC_FEATURES)
        scaled_sql = ", ".join(
            f"{self._input_sql(name)} AS {INPUT_PREFIX}{name}" for name in numeric_cols
        )
        scaling_stage = SQLTransformer(
            statement=f"SELECT *, {scaled_sql} FROM __THIS__"
        )
        input_cols = [INPUT_PREFIX + name for name in (*numeric_cols, *text_columns)]
        text_stages = (
            stage for name in text_columns for stage in self.text_scores[name].stages
        )
        return PipelineModel(
            [
                *text_stages,
                scaling_stage,
                VectorAssembler(inputCols=input_cols, outputCol=VECTOR_COL),
            ]
        )

    def _input_sql(self, feature: str) -> str:
        return f"coalesce({self.scaler.scaled_sql(feature)}, 0D)"


def vector_values(vectors_df: DataFrame) -> Column:
    """Return the feature vectors as an array column, converting them only if `VALUES_COL` is missing."""
    return (
        F.col(VALUES_COL)
        if VALUES_COL in vectors_df.columns
        else vector_to_array(F.col(VECTOR_COL))
    )


def input_columns(model: PipelineModel) -> list[str]:
    """Return the feature table column name for each element of the model's input vector."""
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return [name.removeprefix(INPUT_PREFIX) for name in assembler.getInputCols()]


def apply_text_stage(
    model: PipelineModel, df: DataFrame, column: str
) -> tuple[DataFrame, PipelineModel]:
    """Replace a text column with its score. Return the result and the remaining stages to apply after any joins."""
    score_col = INPUT_PREFIX + column
    for index, stage in enumerate(model.stages):
        if (
            isinstance(stage, LinearRegressionModel)
            and stage.getPredictionCol() == score_col
        ):
            start = index + 1 - len(TextStages._fields)
            end = index + 1
            scored_df = (
                PipelineModel(model.stages[start:end])
                .transform(df)
                .select(*df.columns, score_col)
            )
            return scored_df.drop(column), PipelineModel(
                model.stages[:start] + model.stages[end:]
            )
    return df, model
