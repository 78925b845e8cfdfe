"""Unpivoting from wide to long format, so that a single aggregation grouped by column covers all columns.

One aggregate expression per column and statistic gives the same results, but beyond a few dozen expressions Spark's
generated code is too large for the JVM to compile and runs ten times slower.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.columns import per_column_structs, value_array


def stack_numbers(
    df: DataFrame,
    columns: Sequence[str],
    weight_col: str | None = None,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot numeric columns into rows of column `position`, `value` and row `weight` (1 by default).

    Zero-weight rows are dropped. Each column gets an extra zero-weight null row, so it appears even for empty input.
    """
    filtered_df = df.filter(F.col(weight_col) > 0) if weight_col else df
    values_df = filtered_df.select(
        F.posexplode(value_array(columns, value_type)).alias("position", "value"),
        (F.col(weight_col) if weight_col else F.lit(1)).cast("bigint").alias("weight"),
    )
    positions_df = df.sparkSession.range(len(columns), numPartitions=1)
    return values_df.union(
        positions_df.selectExpr("int(id)", f"CAST(NULL AS {value_type})", "0L")
    )


def unpivot_by_type(df: DataFrame, *keep_cols: Column) -> list[DataFrame]:
    """Unpivot into one DataFrame per data type, with `keep_cols`, the column `position` and each non-null `value`."""
    positions_by_type = defaultdict(dict)
    for position, (name, sql_type) in enumerate(df.dtypes):
        positions_by_type[sql_type][name] = position

    def unpivot_columns(sql_type: str, positions: dict[str, int]) -> DataFrame:
        values_df = df.select(
            *keep_cols,
            F.posexplode(value_array(positions, sql_type)).alias("position", "value"),
        )
        position_in_table = F.expr(
            f"array({', '.join(map(str, positions.values()))})[position]"
        )
        return values_df.filter("value IS NOT NULL").withColumn(
            "position", position_in_table
        )

    return [
        unpivot_columns(sql_type, positions)
        for sql_type, positions in positions_by_type.items()
    ]


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot text columns into rows of `keep_cols`, `column_name` and `text`."""
    return df.select(
        *keep_cols, F.inline(per_column_structs(columns, text="coalesce({0}, '')"))
    )
