"""Helpers for quoting SQL identifiers and literals, and for building expressions over many columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Unquoted, `rating.1` would be parsed as a field of `rating`."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"({float(number)!r}D)"


def per_column_structs(names: Iterable[str], **field_templates: str) -> Column:
    """Build an array with one struct per column, holding `column_name` and one field per SQL template.

    In a template, `{0}` is the placeholder for the column. Use `F.inline` to explode the array into one row per column.
    All expressions go into a single SQL string because, for a small but wide table, building hundreds of `Column`
    objects takes longer than running the query.
    """
    structs = []
    for name in names:
        values = "".join(
            f", '{field}', {template.format(quoted(name))}"
            for field, template in field_templates.items()
        )
        structs.append(f"named_struct('column_name', {text_literal(name)}{values})")
    return F.expr(f"array({', '.join(structs)})")


def value_array(names: Iterable[str], sql_type: str = "double") -> Column:
    """Combine the named columns into an array, casting each to `sql_type`."""
    values = ", ".join(f"CAST({quoted(name)} AS {sql_type})" for name in names)
    return F.expr(f"CAST(array({values}) AS ARRAY<{sql_type}>)")


def double_array(numbers: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(
        f"CAST(array({', '.join(map(double_literal, numbers))}) AS ARRAY<DOUBLE>)"
    )


def string_array(strings: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return F.expr(
        f"CAST(array({', '.join(map(text_literal, strings))}) AS ARRAY<STRING>)"
    )


def name_at(names: Iterable[str], index_col: str = "position") -> Column:
    """Look up the element of `names` at the zero-based index in `index_col`."""
    return string_array(names)[F.col(index_col)]
