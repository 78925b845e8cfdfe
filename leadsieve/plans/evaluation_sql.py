"""DuckDB reference SQL for the exact evaluation metrics of logged scores."""

from leadsieve.plans.inputs_sql import IS_PAID, PREPARED_ORDERS

SCORED_ROWS = f"SELECT *, {IS_PAID} AS paid, score > 0.5 AS predicted FROM score_log WHERE NOT isnan(score)"

PRECISION_AND_F1 = """
    coalesce(count(*) FILTER (paid AND predicted) / nullif(count(*) FILTER (predicted), 0), 0) AS precision_paid,
    coalesce(2 * count(*) FILTER (paid AND predicted)
             / nullif(count(*) FILTER (paid) + count(*) FILTER (predicted), 0), 0) AS f1_paid"""

# Compute ROC-AUC from the Mann-Whitney U statistic, using average ranks for tied scores.
_MEAN_RANK = """
    rank() OVER (PARTITION BY {0} ORDER BY score) + (count(*) OVER (PARTITION BY {0}, score) - 1) / 2 AS mean_rank"""
_ROC_AUC = "(avg(mean_rank) FILTER (paid) - (count(*) FILTER (paid) + 1) / 2) / nullif(count(*) FILTER (NOT paid), 0)"

LEADERBOARD = f"""
    SELECT scorer, (row_number() OVER (ORDER BY {_ROC_AUC} DESC NULLS LAST, scorer))::INT AS place,
           count(*) AS row_count, {_ROC_AUC} AS roc_auc, {PRECISION_AND_F1}
    FROM (SELECT *, {_MEAN_RANK.format("scorer")} FROM ({SCORED_ROWS})) GROUP BY scorer"""

ROC_CURVE = f"""
    WITH scored AS ({SCORED_ROWS}),
    points AS (
        SELECT DISTINCT scorer, dense_rank() OVER falling AS point_number, score AS threshold,
               count(*) FILTER (paid) OVER falling AS tp, count(*) FILTER (NOT paid) OVER falling AS fp
        FROM scored WINDOW falling AS (PARTITION BY scorer ORDER BY score DESC)
        UNION ALL
        SELECT DISTINCT scorer, 0, NULL, 0, 0 FROM scored
    )
    SELECT *, tp / nullif(max(tp) OVER (PARTITION BY scorer), 0) AS tpr,
           fp / nullif(max(fp) OVER (PARTITION BY scorer), 0) AS fpr
    FROM points"""

CONFUSION_MATRIX = f"""
    SELECT scorer, actual_paid, predicted_paid,
           count(*) FILTER (paid::INT = actual_paid AND predicted::INT = predicted_paid) AS row_count
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual_paid, unnest([0, 1, 0, 1]) AS predicted_paid FROM ({SCORED_ROWS}))
    GROUP BY scorer, actual_paid, predicted_paid"""

CLASS_REPORT = f"""
    SELECT scorer, class_value, coalesce(hits / nullif(guesses, 0), 0) AS class_precision,
           coalesce(hits / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * hits / nullif(support + guesses, 0), 0) AS class_f1, support
    FROM (
        SELECT scorer, class_value, count(*) FILTER (paid::INT = class_value) AS support,
               count(*) FILTER (predicted::INT = class_value) AS guesses,
               count(*) FILTER (paid::INT = class_value AND paid = predicted) AS hits
        FROM (SELECT *, unnest([0, 1]) AS class_value FROM ({SCORED_ROWS})) GROUP BY scorer, class_value
    )"""

AVERAGE_PRECISION = f"""
    SELECT scorer, avg(precision_here) FILTER (paid) AS average_precision, avg(paid::INT) AS paid_share
    FROM (
        SELECT *, avg(paid::INT) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_here FROM ({SCORED_ROWS})
    )
    GROUP BY scorer"""

METRICS_BY_SOURCE = f"""
    WITH matched AS (
        SELECT scorer, source_id, score, predicted, fact_of_payment = 1 AS paid
        FROM ({SCORED_ROWS})
        JOIN (SELECT DISTINCT id, source_id, fact_of_payment FROM ({PREPARED_ORDERS})) ON order_id = id
        WHERE source_id IS NOT NULL
    )
    SELECT scorer, source_id, count(*) AS row_count, count(*) FILTER (paid) AS paid_rows, {_ROC_AUC} AS roc_auc,
           {PRECISION_AND_F1}
    FROM (SELECT *, {_MEAN_RANK.format("scorer, source_id")} FROM matched) GROUP BY scorer, source_id"""

_RANKED_ORDERS = f"""
    SELECT scorer, order_id, max(score) AS order_score, bool_or(paid) AS paid,
           row_number() OVER (PARTITION BY scorer ORDER BY max(score) DESC, order_id) AS place,
           count(*) OVER (PARTITION BY scorer) AS order_count
    FROM ({SCORED_ROWS}) GROUP BY scorer, order_id"""

TRIAGE_TIERS = f"""
    SELECT scorer, order_id, order_score, place,
           CASE WHEN place <= ceil(order_count / 4) THEN 'priority' WHEN place > ceil(order_count / 2) THEN 'skip'
                ELSE 'normal' END AS tier
    FROM ({_RANKED_ORDERS})"""

GAIN_TABLE = f"""
    SELECT scorer, worked_percent, count(*) FILTER (worked) AS worked_orders,
           min(order_score) FILTER (worked) AS cutoff_score,
           count(*) FILTER (worked AND paid) AS paid_worked, count(*) FILTER (NOT worked AND paid) AS paid_skipped,
           avg(paid::INT) FILTER (worked) AS worked_precision, avg(worked::INT) FILTER (paid) AS paid_recall,
           avg((NOT paid)::INT) FILTER (NOT worked) AS skipped_precision
    FROM (
        SELECT *, (place - 1) * 100 < order_count * worked_percent AS worked
        FROM (SELECT *, unnest(range(5, 55, 5))::INT AS worked_percent FROM ({_RANKED_ORDERS}))
    )
    GROUP BY scorer, worked_percent"""
