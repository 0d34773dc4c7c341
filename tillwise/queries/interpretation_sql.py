"""DuckDB reference SQL for the predictions and evaluation metrics of the stored interpreter models."""

from tillwise.queries.customers_sql import (
    CUSTOMER_PROFILE,
    unpivot_profile_sql,
    divide_half_even_sql,
    mean_half_even_sql,
)

STORED_MODEL_SCORING = f"""
WITH figures AS ({unpivot_profile_sql(CUSTOMER_PROFILE)}), met AS (
    SELECT rule_id, customer_id, count(*) AS conditions_met
    FROM (SELECT rule_id, unnest(conditions) AS test FROM interpreter_rules) JOIN figures ON feature = test.feature
    WHERE coalesce(value > test.above, true) AND coalesce(value <= test.at_most, true) GROUP BY ALL
)
SELECT model_version, customer_id,
       coalesce(arg_min(segment, rule_id) FILTER (coalesce(conditions_met, 0) = len(conditions)), -1)
           AS predicted_segment
FROM interpreter_rules CROSS JOIN (SELECT DISTINCT customer_id FROM figures) LEFT JOIN met USING (rule_id, customer_id)
GROUP BY model_version, customer_id
"""

_LABEL_COUNTS = f"""
SELECT model_version, label, count(*) FILTER (segment = label) AS support,
       count(*) FILTER (predicted_segment = label) AS predictions,
       count(*) FILTER (segment = predicted_segment) AS hits
FROM (
    SELECT *, unnest(list_distinct([segment, predicted_segment])) AS label
    FROM ({STORED_MODEL_SCORING}) JOIN segment_labels USING (customer_id)
) GROUP BY ALL
"""

RETRAIN_GATE = f"""
SELECT *, f1_score_macro < 0.75 AS needs_retrain, model_version = max(model_version) OVER () AS is_latest
FROM (
    SELECT model_version, sum(support)::BIGINT AS customers, {divide_half_even_sql("sum(hits)", "sum(support)", 4)} AS accuracy,
           {mean_half_even_sql("hits", "greatest(predictions, 1)", 4)} AS precision_macro,
           {mean_half_even_sql("hits", "greatest(support, 1)", 4)} AS recall_macro,
           {mean_half_even_sql("2 * hits", "support + predictions", 4)} AS f1_score_macro
    FROM ({_LABEL_COUNTS}) GROUP BY model_version
)
"""

SEGMENT_CLASS_REPORT = f"""
WITH classes AS (
    SELECT label::VARCHAR AS label, hits / greatest(predictions, 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score, 2 * hits / (support + predictions) AS f1_score, support
    FROM ({_LABEL_COUNTS}) WHERE model_version = (SELECT max(model_version) FROM interpreter_rules)
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(COLUMNS('_score') * support) / sum(support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
"""
