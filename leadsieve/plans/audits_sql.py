"""DuckDB reference SQL for the data quality audits."""

from leadsieve.plans.inputs_sql import (
    IS_AVAILABLE,
    DISTINCT_ORDERS,
    JOINED_ORDERS,
    LABELLED_ORDERS,
    ORDERS,
    HISTORICAL_FEATURES,
    PREPARED_ORDERS,
    render_for_each,
)

REJECTED_ORDERS = f"""
    SELECT id, reason, count(*) AS removed_rows
    FROM (
        SELECT id, CASE WHEN row_number() OVER (PARTITION BY orders) > 1 THEN 'repeated_row'
                        WHEN status_id > 16 THEN 'invalid_status'
                        WHEN subject_id > 36 THEN 'invalid_subject'
                        WHEN additional_status_id = 1 THEN 'additional_status'
                        WHEN original_order_id IS NOT NULL THEN 'duplicate_order' END AS reason
        FROM ({ORDERS}) AS orders
    )
    WHERE reason IS NOT NULL GROUP BY ALL"""

CLEANING_RETENTION = f"""
    WITH distinct_orders AS ({DISTINCT_ORDERS}),
    valid_status AS (FROM distinct_orders WHERE (status_id > 16) IS NOT TRUE),
    valid_subject AS (FROM valid_status WHERE (subject_id > 36) IS NOT TRUE),
    not_excluded AS (FROM valid_subject WHERE (additional_status_id = 1) IS NOT TRUE),
    originals AS (FROM not_excluded WHERE original_order_id IS NULL),
    distinct_links AS (SELECT DISTINCT * FROM suitable_teachers),
    available AS (FROM distinct_links WHERE {IS_AVAILABLE}),
    stages (table_name, stage, stage_number, row_count) AS (
        SELECT 'lesson_orders', 'raw', 1, count(*) FROM lesson_orders
        UNION ALL SELECT 'lesson_orders', 'distinct', 2, count(*) FROM distinct_orders
        UNION ALL SELECT 'lesson_orders', 'valid_status', 3, count(*) FROM valid_status
        UNION ALL SELECT 'lesson_orders', 'valid_subject', 4, count(*) FROM valid_subject
        UNION ALL SELECT 'lesson_orders', 'not_excluded', 5, count(*) FROM not_excluded
        UNION ALL SELECT 'lesson_orders', 'originals', 6, count(*) FROM originals
        UNION ALL SELECT 'suitable_teachers', 'raw', 1, count(*) FROM suitable_teachers
        UNION ALL SELECT 'suitable_teachers', 'distinct', 2, count(*) FROM distinct_links
        UNION ALL SELECT 'suitable_teachers', 'available', 3, count(*) FROM available
        UNION ALL SELECT 'suitable_teachers', 'matched', 4, count(*) FROM available
                  WHERE order_id IN (SELECT id FROM originals)
    )
    SELECT *, 100 * row_count / nullif(first(row_count) OVER (PARTITION BY table_name ORDER BY stage_number), 0)
              AS percent_left
    FROM stages"""

ORDERS_WITHOUT_TEACHER = f"""
    SELECT id, fact_of_payment, count(DISTINCT teacher_id) AS linked_teachers,
           CASE WHEN linked_teachers = 0 THEN 'no_link' ELSE 'none_available' END AS reason
    FROM ({PREPARED_ORDERS}) LEFT JOIN suitable_teachers ON order_id = id
    WHERE id NOT IN (SELECT order_id FROM suitable_teachers WHERE {IS_AVAILABLE})
    GROUP BY id, fact_of_payment"""

LINK_INTEGRITY = render_for_each(
    ["suitable_teachers", "preferred_teachers"],
    """
    SELECT '{0}' AS table_name, count(*) AS row_count, count(DISTINCT (teacher_id, order_id)) AS distinct_pairs,
           count(*) FILTER (teacher_id NOT IN (SELECT id FROM teachers_info)) AS unknown_teacher_rows,
           count(*) FILTER (order_id NOT IN (SELECT id FROM lesson_orders UNION SELECT id FROM incoming_orders))
               AS unknown_order_rows,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT teacher_id) AS n FROM {0} GROUP BY order_id))
               AS max_teachers_per_order,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT order_id) AS n FROM {0} GROUP BY teacher_id))
               AS max_orders_per_teacher
    FROM {0}""",
    " UNION ALL ",
)

JOINED_NULL_COUNTS = f"""
    WITH joined AS ({JOINED_ORDERS})
    SELECT column_name, (SELECT count(*) FROM joined) - filled AS null_count, (SELECT count(*) FROM joined) AS row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM joined) ON COLUMNS(*) INTO NAME column_name VALUE filled)"""

_CLASS_COUNTS = """
    SELECT '{0}' AS stage, unnest([0, 1])::TINYINT AS fact_of_payment,
           unnest([count(*) FILTER (label = 0), count(*) FILTER (label = 1)]) AS row_count, count(*) AS total
    FROM {0}"""
LABEL_BALANCE = f"""
    WITH before_folding AS (SELECT own_paid AS label FROM ({LABELLED_ORDERS})),
    prepared_orders AS (SELECT fact_of_payment AS label FROM ({PREPARED_ORDERS})),
    feature_rows AS (SELECT fact_of_payment AS label FROM ({HISTORICAL_FEATURES}))
    SELECT * EXCLUDE (total), 100 * row_count / nullif(total, 0) AS share_percent
    FROM ({render_for_each(["before_folding", "prepared_orders", "feature_rows"], _CLASS_COUNTS, " UNION ALL ")})"""
