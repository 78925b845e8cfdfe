"""DuckDB reference SQL for scoring with the imported trees. Shapley values are verified by brute force instead."""

from leadsieve.plans.inputs_sql import INCOMING_FEATURES, render_for_each
from leadsieve.rules import NUMERIC_FEATURES

STORED_TREE_SCORES = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM ({INCOMING_FEATURES})),
    nodes AS (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_id, unnest(nodes, recursive := true) FROM stored_trees
    ), visits AS (
        SELECT line, unnest((SELECT list(tree_id) FROM stored_trees)) AS tree_id, 0 AS node_id FROM numbered
        UNION ALL
        SELECT line, tree_id,
               CASE WHEN CASE feature {render_for_each(NUMERIC_FEATURES, "WHEN '{0}' THEN {0}::DOUBLE", " ")} END > threshold
                    THEN right_child ELSE left_child END
        FROM visits JOIN nodes USING (tree_id, node_id) JOIN numbered USING (line) WHERE feature IS NOT NULL
    ), scores AS (
        SELECT line, 1 / (1 + exp(-sum(leaf_value))) AS payment_proba
        FROM visits JOIN nodes USING (tree_id, node_id) GROUP BY line
    )
    SELECT id, teacher_id, contact_result, 1 - payment_proba AS non_payment_proba, payment_proba,
           (payment_proba > 0.5)::INT AS predicted_paid
    FROM numbered JOIN scores USING (line)"""
