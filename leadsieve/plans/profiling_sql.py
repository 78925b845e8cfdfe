"""DuckDB reference SQL for the exact profiling reports."""

from collections.abc import Mapping, Sequence

from leadsieve.plans import profiling
from leadsieve.plans.inputs_sql import (
    DISTINCT_ORDERS,
    DISTINCT_TEACHERS,
    ORDER_MONTH,
    ORDERS,
    TEACHERS,
    render_for_each,
)

_TABLES = {
    "lesson_orders": ORDERS,
    "teachers_info": TEACHERS,
    "suitable_teachers": "FROM suitable_teachers",
    "preferred_teachers": "FROM preferred_teachers",
}


def _per_table_sql(template: str, table_names: Sequence[str] = tuple(_TABLES)) -> str:
    return " UNION ALL ".join(
        template.format(name=name, rows=_TABLES[name]) for name in table_names
    )


def _unpivot_distinct_rows_sql(columns_by_table: Mapping[str, Sequence[str]]) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, unnest({list(column_names)}) AS column_name,
               unnest([{render_for_each(column_names, "{0}::DOUBLE")}]) AS value
        FROM (SELECT DISTINCT * FROM ({_TABLES[table]}))"""
        for table, column_names in columns_by_table.items()
    )


TABLE_PROFILE = _per_table_sql("""
    SELECT '{name}' AS table_name, column_name, (cid + 1)::INT AS column_number,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {name}) AS row_count, filled_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({rows})) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
    JOIN pragma_table_info('{name}') ON name = column_name""")

MISSINGNESS_MAP = f"""
    SELECT range_start, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
           missing_count / row_count AS missing_share
    FROM (
        UNPIVOT (SELECT id - (id % 1000 + 1000) % 1000 AS range_start, COLUMNS(*) IS NULL AS "\\0" FROM ({ORDERS}))
        ON COLUMNS(* EXCLUDE (range_start)) INTO NAME column_name VALUE missing
    )
    GROUP BY range_start, column_name"""

REPEATED_ROW_COUNTS = _per_table_sql("""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS surplus_rows,
           100 * surplus_rows / nullif(row_count, 0) AS surplus_percent
    FROM ({rows}) AS whole_row""")

VALUE_COUNTS = f"""
    SELECT table_name, column_name, value, count(*) AS row_count,
           row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) AS frequency_rank
    FROM ({_unpivot_distinct_rows_sql(profiling.CATEGORICAL_COLUMNS)})
    WHERE value IS NOT NULL GROUP BY table_name, column_name, value"""

CLASS_SHARES = f"""
    SELECT table_name, column_name, value::BIGINT AS class_value, count(*) AS row_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_percent
    FROM ({_unpivot_distinct_rows_sql(profiling.CLASS_COLUMNS)})
    WHERE value IS NOT NULL GROUP BY table_name, column_name, value"""

MONTHLY_VOLUME = f"""
    SELECT {ORDER_MONTH} AS order_month, count(*) AS row_count
    FROM ({DISTINCT_ORDERS}) WHERE (status_id > 16) IS NOT TRUE AND order_month IS NOT NULL GROUP BY ALL"""

DISTINCT_COUNTS = _per_table_sql(
    """
    SELECT '{name}' AS table_name, column_name, distinct_count,
           distinct_count = (SELECT count(DISTINCT whole_row) FROM ({rows}) AS whole_row) AS is_unique
    FROM (
        UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM ({rows}))
        ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
    )""",
    ["lesson_orders", "teachers_info", "suitable_teachers"],
)

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3"

NUMERIC_DESCRIPTION = f"""
    SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM ({_unpivot_distinct_rows_sql(profiling.NUMERIC_COLUMNS)}) GROUP BY ALL"""

BOX_STATISTICS = f"""
    WITH cells AS ({_unpivot_distinct_rows_sql(profiling.BOX_PLOT_COLUMNS)}),
    boxes AS (
        SELECT column_name, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM cells GROUP BY column_name
    )
    SELECT column_name, q1, q2, q3,
           min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
           max(value) FILTER (value BETWEEN low AND high) AS whisker_high,
           count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
    FROM cells JOIN boxes USING (column_name) GROUP BY ALL"""

FLAG_BALANCE = f"""
    SELECT flag_name, count(*) FILTER (flag = 0) AS zero_count, count(*) FILTER (flag = 1) AS one_count,
           count(*) FILTER (flag IS NULL OR flag NOT IN (0, 1)) AS other_count
    FROM ({DISTINCT_TEACHERS}) UNPIVOT INCLUDE NULLS (flag FOR flag_name IN ({", ".join(profiling.PROFILE_FLAGS)}))
    GROUP BY ALL"""

OFF_VALUE_SHARE = f"""
    SELECT column_name, expected_value, count(*) AS teacher_count,
           count(*) FILTER (value IS DISTINCT FROM expected_value) AS off_count,
           100 * off_count / teacher_count AS off_percent
    FROM (
        SELECT unnest(['lesson_duration', 'lesson_cost']) AS column_name, unnest([60, 500])::DOUBLE AS expected_value,
               unnest([lesson_duration, lesson_cost]) AS value
        FROM ({DISTINCT_TEACHERS})
    )
    GROUP BY column_name, expected_value"""

_FREE_TEXTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, min(id) AS first_id, {name} AS example "
    f"FROM {table} GROUP BY ALL"
    for table, column_names in profiling.FREE_TEXT_COLUMNS.items()
    for name in column_names
)
DISTINCT_EXAMPLES = f"""
    SELECT table_name, column_name,
           (row_number() OVER (PARTITION BY table_name, column_name ORDER BY first_id, example NULLS FIRST))::INT
               AS example_number,
           first_id, example
    FROM ({_FREE_TEXTS}) QUALIFY example_number <= 10"""
