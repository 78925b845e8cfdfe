"""DuckDB reference SQL for the conversion reports."""

from leadsieve.plans.conversion import SEGMENT_COLUMNS
from leadsieve.plans.inputs_sql import (
    HISTORICAL_FEATURES,
    HISTORICAL_TEXTS,
    PREPARED_ORDERS,
    TOKENIZE_TEMPLATE,
    render_for_each,
)

_PAID_ORDERS = "count(DISTINCT id) FILTER (fact_of_payment = 1)"
_SHARE = f"{_PAID_ORDERS} / count(DISTINCT id)"
_CONVERSION_METRICS = f"count(DISTINCT id) AS order_count, {_PAID_ORDERS} AS paid_orders, {_SHARE} AS paid_share"

MONTH_AND_PRICE_CONVERSION = f"""
    SELECT coalesce(order_month, 0)::TINYINT AS order_month, lesson_price_cat, {_CONVERSION_METRICS}
    FROM ({PREPARED_ORDERS}) GROUP BY ALL"""

SEGMENT_CONVERSION = f"""
    WITH segments AS (
        SELECT id, fact_of_payment, unnest({list(SEGMENT_COLUMNS)}) AS column_name,
               unnest([{render_for_each(SEGMENT_COLUMNS, "coalesce({0}::VARCHAR, 'missing')")}]) AS segment
        FROM ({PREPARED_ORDERS})
    )
    SELECT column_name, segment, {_CONVERSION_METRICS}, paid_share / nullif((SELECT {_SHARE} FROM segments), 0) AS lift
    FROM segments GROUP BY column_name, segment"""

TEACHER_CONVERSION = f"""
    SELECT teacher_id, teacher_id IN (SELECT id FROM teachers_info) AS is_known, count(*) AS feature_rows, {_CONVERSION_METRICS}
    FROM ({HISTORICAL_FEATURES}) GROUP BY teacher_id"""

WORD_CONVERSION = f"""
    WITH texts AS ({HISTORICAL_TEXTS})
    SELECT column_name, word, {_CONVERSION_METRICS}, paid_share / nullif((SELECT {_SHARE} FROM texts), 0) AS lift
    FROM (SELECT id, fact_of_payment, column_name, unnest({TOKENIZE_TEMPLATE.format("text")}) AS word FROM texts)
    GROUP BY column_name, word"""
