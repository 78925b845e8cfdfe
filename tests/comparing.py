"""Test helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each single-file or multi-file Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query on the folder's tables and return a pandas DataFrame, with numeric nulls as NaN."""
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pandas()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing doubles within `tolerance`."""
    unmatched = defaultdict(list)
    for row in expected:
        unmatched[_mask_doubles(row)].append(row)
    for row in collect_rows(df):
        candidates = unmatched[_mask_doubles(row)]
        assert candidates, f"Unexpected row {row}"
        nearest = (
            row
            if row in candidates
            else min(
                candidates, key=lambda candidate: _max_row_difference(row, candidate)
            )
        )
        assert _max_row_difference(row, nearest) <= tolerance, f"{row} != {nearest}"
        candidates.remove(nearest)
    missing = [row for rows in unmatched.values() for row in rows]
    assert not missing, f"{len(missing)} rows are missing, such as {missing[0]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of a DuckDB query on the folder's tables."""
    result = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def _mask_doubles(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_mask_doubles, value))
    return float if isinstance(value, float) else value


def _iter_doubles(values: Sequence) -> Iterator[float]:
    for value in values:
        if isinstance(value, (list, tuple)):
            yield from _iter_doubles(value)
        elif isinstance(value, float):
            yield value


def _max_row_difference(actual: Sequence, expected: Sequence) -> float:
    """Return the max difference between two rows' doubles (relative for magnitudes above 1), or infinity on NaN."""
    diffs = [
        abs(left - right) / max(1, abs(right))
        for left, right in zip(_iter_doubles(actual), _iter_doubles(expected))
    ]
    return math.inf if any(map(math.isnan, diffs)) else max(diffs, default=0.0)
