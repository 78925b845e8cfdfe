"""DuckDB reference SQL for scaling and text encoding. The splits are random and have no SQL equivalent."""

from leadsieve.plans.inputs_sql import (
    INCOMING_FEATURES,
    IS_PAID,
    IS_VALID_ORDER,
    HISTORICAL_FEATURES,
    HISTORICAL_TEXTS,
    PARSE_TIMESTAMP_TEMPLATE,
    TOKENIZE_TEMPLATE,
    render_for_each,
)
from leadsieve.rules import NUMERIC_FEATURES

FEATURE_STATISTICS = f"""
    SELECT unnest({list(NUMERIC_FEATURES)}) AS feature,
           unnest([{render_for_each(NUMERIC_FEATURES, "count({0})")}]) AS value_count,
           unnest([{render_for_each(NUMERIC_FEATURES, "avg({0})")}]) AS mean_value,
           unnest([{render_for_each(NUMERIC_FEATURES, "stddev_pop({0})")}]) AS std_value
    FROM ({HISTORICAL_FEATURES})"""

_MOMENTS = f"""
    SELECT {render_for_each(NUMERIC_FEATURES, "avg({0}) AS mean_{0}, stddev_pop({0}) AS std_{0}")} FROM ({HISTORICAL_FEATURES})"""
_STANDARDIZE_TEMPLATE = "CASE WHEN std_{0} > 0 THEN ({0} - mean_{0}) / std_{0} WHEN {0} IS NOT NULL THEN 0 END"

STANDARDIZED_FEATURES = f"""
    SELECT id, teacher_id, fact_of_payment, purpose, contact_result, {render_for_each(NUMERIC_FEATURES, _STANDARDIZE_TEMPLATE + " AS {0}")}
    FROM ({HISTORICAL_FEATURES}), ({_MOMENTS})"""

INCOMING_FEATURE_ARRAYS = f"""
    SELECT id, teacher_id, purpose, contact_result,
           [{render_for_each(sorted(NUMERIC_FEATURES), "coalesce(" + _STANDARDIZE_TEMPLATE + ", 0)")}] AS features
    FROM ({INCOMING_FEATURES}), ({_MOMENTS})"""

_NGRAMS_TEMPLATE = (
    "[list_sort(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))"
    f" FOR words IN [{TOKENIZE_TEMPLATE}]][1]"
)

VOCABULARY = f"""
    SELECT column_name, term, len(string_split(term, ' '))::INT AS word_count, count(*) AS row_count
    FROM (SELECT column_name, unnest({_NGRAMS_TEMPLATE.format("text")}) AS term FROM ({HISTORICAL_TEXTS})) GROUP BY ALL"""

ENCODED_TEXTS = f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS line, id, teacher_id, purpose, contact_result FROM ({INCOMING_FEATURES})
    ), terms AS (
        SELECT line, column_name, unnest({_NGRAMS_TEMPLATE.format("text")}) AS term
        FROM numbered UNPIVOT (text FOR column_name IN (purpose, contact_result))
    )
    SELECT id, teacher_id,
           coalesce(list(term ORDER BY term) FILTER (row_count > 0 AND column_name = 'purpose'), []) AS purpose_terms,
           coalesce(list(term ORDER BY term) FILTER (row_count > 0 AND column_name <> 'purpose'), []) AS contact_terms,
           (count(term) - count(row_count))::INT AS unknown_terms
    FROM numbered LEFT JOIN terms USING (line) LEFT JOIN ({VOCABULARY}) USING (column_name, term)
    GROUP BY line, id, teacher_id"""

FEATURE_DRIFT = f"""
    WITH cells AS (
        SELECT is_new, unnest({list(NUMERIC_FEATURES)}) AS feature,
               unnest([{render_for_each(NUMERIC_FEATURES, "{0}::DOUBLE")}]) AS x
        FROM (SELECT false AS is_new, * FROM ({HISTORICAL_FEATURES}) UNION ALL SELECT true, * FROM ({INCOMING_FEATURES}))
    ), sides AS (
        SELECT *, if(is_new, NULL, x) AS past_x, if(is_new, x, NULL) AS new_x FROM cells
    ), placed AS (
        SELECT *, count(past_x) OVER so_far / nullif(count(past_x) OVER whole, 0)
                  - count(new_x) OVER so_far / nullif(count(new_x) OVER whole, 0) AS gap,
               new_x < min(past_x) OVER whole OR new_x > max(past_x) OVER whole AS is_outside
        FROM sides WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
    )
    SELECT feature, count(past_x) AS past_values, count(new_x) AS new_values,
           avg((x IS NULL)::INT) FILTER (NOT is_new) AS past_missing_share,
           avg((x IS NULL)::INT) FILTER (is_new) AS new_missing_share,
           max(abs(gap)) AS ks_distance, sum(is_outside::INT)::BIGINT AS outside_values
    FROM placed GROUP BY feature"""

CLIENT_HISTORY = f"""
    WITH placed AS (
        SELECT id, min(client_id) AS client_id, min({PARSE_TIMESTAMP_TEMPLATE.format("order_date")}) AS placed_at
        FROM lesson_orders WHERE {IS_VALID_ORDER} AND original_order_id IS NULL GROUP BY id
    ), payments AS (
        SELECT coalesce(original_order_id, id) AS paid_id, min({PARSE_TIMESTAMP_TEMPLATE.format("payment_date")}) AS paid_at
        FROM lesson_orders WHERE {IS_VALID_ORDER} AND {IS_PAID} GROUP BY paid_id
    )
    SELECT own.id, own.client_id, own.placed_at,
           if(own.client_id IS NULL OR own.placed_at IS NULL, NULL, count(earlier.id)) AS prior_orders,
           if(prior_orders IS NULL, NULL, count(*) FILTER (paid_at < own.placed_at)) AS prior_paid_orders,
           max(earlier.placed_at) AS previous_order_at
    FROM placed own
    LEFT JOIN placed earlier ON earlier.client_id = own.client_id AND earlier.placed_at < own.placed_at
    LEFT JOIN payments ON paid_id = earlier.id
    GROUP BY own.id, own.client_id, own.placed_at"""
