"""DuckDB reference SQL for the merged order table."""

from leadsieve.plans.inputs_sql import DELIVERIES, DISTINCT_ORDERS

CURRENT_ORDERS = f"""
    SELECT *, NULL::TIMESTAMP AS received_at FROM ({DISTINCT_ORDERS}) WHERE id NOT IN (SELECT id FROM incoming_orders)
    UNION ALL
    SELECT DISTINCT * FROM ({DELIVERIES}) QUALIFY received_at = max(received_at) OVER (PARTITION BY id)"""
