"""DuckDB reference queries for each streaming job's expected output after all input has been processed."""

from leadsieve.plans.calls_sql import CALL_IS_VALID
from leadsieve.plans.evaluation_sql import PRECISION_AND_F1, SCORED_ROWS
from leadsieve.plans.inputs_sql import LABELLED_ORDERS, INCOMING_FEATURES

UNLABELLED_FEATURES = f"SELECT * EXCLUDE (fact_of_payment) FROM ({INCOMING_FEATURES})"

AGGREGATED_LABELS = f"""
    SELECT order_group AS id, max(own_paid) AS fact_of_payment,
           count(DISTINCT members.id) FILTER (original_order_id IS NOT NULL) AS duplicate_orders
    FROM ({LABELLED_ORDERS}) AS members GROUP BY order_group HAVING bool_or(original_order_id IS NULL)"""

DAILY_CALL_COUNTS = f"""
    SELECT call_date, count(*) FILTER (is_valid) AS accepted_calls, count(*) FILTER (NOT is_valid) AS rejected_calls
    FROM (SELECT DISTINCT call_id, received_at::DATE AS call_date, {CALL_IS_VALID} AS is_valid FROM predict_calls)
    GROUP BY call_date"""

MONTHLY_METRICS = f"""
    SELECT scorer, date_trunc('month', scored_at)::DATE AS score_month,
           count(*) FILTER (paid AND predicted) AS tp, count(*) FILTER (NOT paid AND predicted) AS fp,
           count(*) FILTER (paid AND NOT predicted) AS fn, count(*) FILTER (NOT paid AND NOT predicted) AS tn,
           {PRECISION_AND_F1}
    FROM ({SCORED_ROWS}) GROUP BY scorer, score_month"""
