"""Helpers for unioning multiple tables or reports."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, adding a leading column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_name.items()
    )
