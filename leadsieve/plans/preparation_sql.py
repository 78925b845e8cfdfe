"""DuckDB reference SQL for the data preparation jobs."""

from leadsieve.plans.inputs_sql import (
    IS_AVAILABLE,
    ORDER_MONTH,
    PARSE_TIMESTAMP_TEMPLATE,
    render_for_each,
)
from leadsieve.rules import BYTE_COLUMNS, ORDER_DATES

CLEANED_LINKS = f"""
    SELECT DISTINCT 'suitable' AS link_kind, teacher_id, order_id, contact_result, enable_auto_assign, enable_assign
    FROM suitable_teachers WHERE {IS_AVAILABLE}
    UNION ALL
    SELECT DISTINCT 'preferred', teacher_id, order_id, NULL, NULL, NULL FROM preferred_teachers"""

PARSED_ORDER_DATES = f"""
    SELECT id, {render_for_each(ORDER_DATES, PARSE_TIMESTAMP_TEMPLATE + " AS {0}")}, {ORDER_MONTH} AS order_month,
           {render_for_each(ORDER_DATES, "({0} IS NOT NULL AND " + PARSE_TIMESTAMP_TEMPLATE + " IS NULL)::INT", " + ")} AS bad_dates
    FROM lesson_orders"""

WRAPPED_ORDER_CODES = f"""
    SELECT id, {render_for_each(BYTE_COLUMNS, "(({0} % 256 + 384) % 256 - 128)::TINYINT AS {0}")},
           {render_for_each(BYTE_COLUMNS, "coalesce({0} NOT BETWEEN -128 AND 127, false)::INT", " + ")} AS wrapped_values
    FROM (SELECT * REPLACE (coalesce(pupil_category_new_id, -1) AS pupil_category_new_id) FROM lesson_orders)"""

PURPOSE_FIELDS = """
    WITH purposes AS (
        SELECT DISTINCT id, purpose, ' ' || chr(9) || chr(13) || chr(160) AS padding FROM lesson_orders
    ), parsed AS (
        SELECT id, purpose,
               [{'label': lower(trim(part[:strpos(part, ':') - 1], padding)),
                 'value': trim(part[strpos(part, ':') + 1:], padding)}
                FOR part IN string_split(replace(purpose, chr(10), ';'), ';') IF contains(part, ':')] AS entries
        FROM purposes
    )
    SELECT id, purpose,
           [entry.value FOR entry IN entries IF entry.label = 'раздел' AND entry.value <> ''][1] AS pupil_section,
           [entry.value FOR entry IN entries IF entry.label = 'пожелания' AND entry.value <> ''][1] AS pupil_additions,
           [entry.value FOR entry IN entries IF entry.label = 'ученик' AND entry.value <> ''][1] AS pupil_category,
           [entry.value FOR entry IN entries IF entry.label = 'уровень' AND entry.value <> ''][1] AS pupil_knlvl,
           [entry.value FOR entry IN entries IF entry.label = 'цель' AND entry.value <> ''][1] AS pupil_goal
    FROM parsed"""
