"""DuckDB reference SQL for the duplicate order and duplicate column jobs."""

from leadsieve.plans.inputs_sql import (
    DISTINCT_TEACHERS,
    LABELLED_ORDERS,
    ORDERS,
    IS_PAID,
    IS_VALID_ORDER,
    render_for_each,
)
from leadsieve.sources.schemas import LESSON_ORDERS

PROPAGATED_LABELS = f"SELECT id, original_order_id, order_group, own_paid, fact_of_payment FROM ({LABELLED_ORDERS})"

GROUP_SUMMARY = f"""
    WITH valid AS (SELECT id, original_order_id, {IS_PAID} AS paid FROM lesson_orders WHERE {IS_VALID_ORDER}),
    groups AS (
        SELECT original_order_id AS order_group, count(DISTINCT id) AS duplicate_orders,
               count(DISTINCT id) FILTER (paid) AS paid_duplicates,
               original_order_id IN (SELECT id FROM valid WHERE original_order_id IS NULL) AS has_original,
               original_order_id IN (SELECT id FROM valid WHERE original_order_id IS NULL AND paid) AS original_paid
        FROM valid WHERE original_order_id IS NOT NULL GROUP BY original_order_id
    )
    SELECT *, has_original AND NOT original_paid AND paid_duplicates > 0 AS label_changed FROM groups"""

# Recurse from roots and orphans to their descendants, so any unvisited order must lead into a cycle.
CHAIN_ROOTS = """
    WITH RECURSIVE parents AS (
        SELECT id, CASE WHEN count(original_order_id) = count(*) THEN min(original_order_id) END AS parent
        FROM lesson_orders GROUP BY id
    ), ended AS (
        SELECT id, CASE WHEN parent IS NULL THEN 'root' ELSE 'orphan' END AS outcome, coalesce(parent, id) AS end_id,
               (parent IS NOT NULL)::BIGINT AS hops
        FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT id FROM parents)
        UNION ALL
        SELECT parents.id, outcome, end_id, hops + 1 FROM parents JOIN ended ON parents.parent = ended.id
    )
    SELECT id, coalesce(outcome, 'cycle') AS outcome, end_id, hops FROM parents LEFT JOIN ended USING (id)"""

LOST_PAYMENTS = f"""
    WITH payments AS (
        SELECT id, coalesce(original_order_id, id) AS order_group, bool_or({IS_VALID_ORDER}) AS passes
        FROM lesson_orders WHERE {IS_PAID} GROUP BY ALL
    ), originals AS (SELECT id, {IS_VALID_ORDER} AS passes FROM lesson_orders WHERE original_order_id IS NULL)
    SELECT id, order_group,
           CASE WHEN NOT passes THEN 'payment_filtered'
                WHEN order_group NOT IN (SELECT id FROM lesson_orders) THEN 'original_absent'
                WHEN order_group NOT IN (SELECT id FROM originals) THEN 'original_is_duplicate'
                ELSE 'original_filtered' END AS reason
    FROM payments
    WHERE NOT (passes AND order_group IN (SELECT id FROM originals WHERE originals.passes))"""

_DIFFERING_COLUMNS = render_for_each(
    sorted(LESSON_ORDERS.columns), "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END"
)
CONFLICTING_VERSIONS = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT orders) AS versions,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
    FROM ({ORDERS}) AS orders GROUP BY id HAVING versions > 1"""

EQUAL_COLUMNS = f"""
    WITH cells AS (
        UNPIVOT (
            SELECT id AS teacher,
                   CASE WHEN COLUMNS(*) IS NULL THEN 'null'
                        WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN 'text ' || COLUMNS(*)
                        ELSE 'number ' || (TRY_CAST(COLUMNS(*) AS DOUBLE) + 0) END AS "\\0"
            FROM ({DISTINCT_TEACHERS})
        ) ON COLUMNS(* EXCLUDE (teacher)) INTO NAME column_name VALUE cell
    ), contents AS (
        SELECT name AS column_name, cid, list(cell ORDER BY teacher) AS content
        FROM pragma_table_info('teachers_info') LEFT JOIN cells ON name = column_name GROUP BY name, cid
    )
    SELECT column_name, count(*) OVER twins > 1 AS has_twin,
           CASE WHEN has_twin THEN arg_min(column_name, cid) OVER twins END AS first_twin,
           has_twin AND (contains(column_name, '.') OR contains(column_name, '__')) AS dropped
    FROM contents WINDOW twins AS (PARTITION BY content)"""
