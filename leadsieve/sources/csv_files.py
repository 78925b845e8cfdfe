"""Read and write standard CSV: UTF-8, comma-delimited, with a header row and quotes escaped by doubling."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from leadsieve.functions.columns import quoted
from leadsieve.sources.filesystem import exists, check_safe_to_overwrite

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the rows to a directory of CSV files, each with a header, overwriting any existing output."""
    check_safe_to_overwrite(rows.sparkSession, folder)
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(str(folder), compression=compression)


def read_csv(
    spark: SparkSession,
    *paths: str,
    schema: StructType | None = None,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Read CSV from the first path that exists, inferring the schema if none is given.

    CSV cannot distinguish null from an empty string. Empty fields become null, except in `never_null` string columns.
    """
    path = next((path for path in paths if exists(spark, path)), None)
    if path is None:
        raise FileNotFoundError(f"No CSV at {' or '.join(map(str, paths))}")
    is_multiline = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(str(path), schema=schema, inferSchema=schema is None)
    return df.fillna("", list(never_null)) if never_null else df


def read_csv_with_types(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV and cast its columns to the declared types, avoiding a schema inference pass.

    A duplicate column such as `rating.1` takes the type of the original. Other undeclared columns remain strings.
    Integer columns accept the formats that DataFrame libraries write: `7.0`, `True` or `nan`.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(str(path))

    def build_cast_expr(name: str) -> str:
        sql_type = column_types.get(name) or column_types.get(
            re.split(r"\.|__", name)[0], "string"
        )
        expr = quoted(name)
        if sql_type.endswith("int"):
            when_clauses = (
                "WHEN 'true' THEN '1' WHEN 'false' THEN '0' WHEN 'nan' THEN NULL"
            )
            expr = f"CAST(CASE lower({expr}) {when_clauses} ELSE {expr} END AS DECIMAL(38, 6))"
        return f"CAST({expr} AS {sql_type}) AS {quoted(name)}"

    return raw_df.selectExpr(*map(build_cast_expr, raw_df.columns))
