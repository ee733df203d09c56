"""DuckDB reference SQL for model predictions, computed by traversing the trees in the node table."""

from tabflow.queries.inputs_sql import (
    ACCEPTED_VALUES_CTE,
    CATEGORY_PAIRS,
    CONFUSION_COUNTS,
    HAS_FEATURES,
    LABELLED_CTE,
    NUMERIC_PAIRS,
    METRIC_EXPRESSIONS,
    SCORED_REQUESTS_CTE,
    SPLIT_VALUES_CTE,
    build_roc_auc_query,
    build_leaf_query,
    build_probability_query,
)

_SCORED_PROSPECTS_CTE = f"""
prospect_values AS (
    SELECT customer_id AS id, {NUMERIC_PAIRS} FROM prospects WHERE {HAS_FEATURES}
    UNION ALL BY NAME SELECT customer_id AS id, {CATEGORY_PAIRS} FROM prospects WHERE {HAS_FEATURES}),
scored AS (FROM prospects LEFT JOIN ({build_probability_query("prospect_values")}) ON id = customer_id)"""

PREDICT_PROSPECTS = f"""
WITH {_SCORED_PROSPECTS_CTE} SELECT customer_id, 1 - p1 AS p0, p1, (p1 > 0.5)::BIGINT AS prediction FROM scored"""

FOLLOW_UP_LIST = f"""
WITH {_SCORED_PROSPECTS_CTE}
SELECT city_tier, (row_number() OVER (PARTITION BY city_tier ORDER BY p1 DESC, customer_id))::INT AS place,
    customer_id, p1
FROM scored WHERE p1 > 0.5 AND coalesce(prod_taken, 0) = 0 QUALIFY place <= 100"""

DECISION_REPORT = """
SELECT DISTINCT run_id, customer_id, (p1 > 0.5)::BIGINT AS prediction,
    if(p1 > 0.5, 'likely', 'not_likely') AS verdict, 100 * greatest(p1, 1 - p1) AS confidence_pct,
    100 * (1 - p1) AS p0_pct, 100 * p1 AS p1_pct, p0_pct - 50 AS p0_delta, p1_pct - 50 AS p1_delta,
    if(p1 > 0.5, 'follow_up', 'other_marketing') AS action
FROM run_scores WHERE NOT isnan(p1)"""

BEST_PRODUCT_TO_PITCH = f"""
WITH {ACCEPTED_VALUES_CTE},
pitches AS (
    SELECT request_id, choice AS own, unnest(choices) AS product, unnest(range(len(choices))) AS product_no
    FROM accepted WHERE feature = 'product_pitched'),
variants AS (
    SELECT [request_id, product_no] AS id, feature, number,
        if(feature = 'product_pitched', product, category) AS category
    FROM accepted_values JOIN pitches ON request_id = accepted_values.id)
SELECT request_id, own AS product_pitched, max(p1) FILTER (product = own) AS p1,
    first(product ORDER BY p1 DESC, product <> own, product_no) AS best_product, max(p1) AS best_p1
FROM pitches JOIN ({build_probability_query("variants")}) ON id = [request_id, product_no] GROUP BY request_id, own"""

COMPARE_MODELS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT model_name, channel, count(*) AS request_count,
    count(*) FILTER (rival.p1 > 0.5 AND scored.p1 <= 0.5) AS gained,
    count(*) FILTER (rival.p1 <= 0.5 AND scored.p1 > 0.5) AS lost, avg(abs(rival.p1 - scored.p1)) AS mean_shift
FROM scored JOIN ({build_probability_query("accepted_values", "model_name <> 'v1'")}) AS rival ON id = request_id
GROUP BY model_name, channel"""

FORM_CODE_IMPACT = f"""
WITH {SCORED_REQUESTS_CTE},
form_values AS (SELECT request_id AS id, feature, form_value AS number, NULL::VARCHAR AS category FROM accepted)
SELECT (scored.p1 > 0.5)::BIGINT AS model_prediction, (misread.p1 > 0.5)::BIGINT AS form_prediction,
    count(*) AS request_count, avg(abs(scored.p1 - misread.p1)) AS mean_shift,
    max(abs(scored.p1 - misread.p1)) AS max_shift
FROM scored JOIN ({build_probability_query("form_values")}) AS misread ON id = request_id GROUP BY ALL"""

REQUEST_OUTCOMES = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT channel, count(*) AS request_count, count(*) - count(prod_taken) AS unknown_count, {CONFUSION_COUNTS},
    avg(((p1 > 0.5)::INT = prod_taken)::INT) AS accuracy
FROM scored LEFT JOIN prospects USING (customer_id) WHERE p1 IS NOT NULL GROUP BY channel"""

MODEL_SAVE_LOAD = f"""
WITH {SPLIT_VALUES_CTE}, test_values AS (FROM split_values WHERE id.split = 'test')
SELECT model_name, id.row_no AS row_no, p1 FROM ({build_probability_query("test_values", "true")})"""

EVALUATE_SPLITS = f"""
WITH {LABELLED_CTE}, {SPLIT_VALUES_CTE},
scored AS (
    SELECT model_name, split, prod_taken, p1
    FROM labelled JOIN ({build_probability_query("split_values", "true")}) ON id.split = split AND id.row_no = row_no),
metrics AS (
    SELECT *, {METRIC_EXPRESSIONS} FROM (SELECT model_name, split, count(*) AS row_count, {CONFUSION_COUNTS} FROM scored GROUP BY ALL))
SELECT metrics.*, roc_auc, if(split = 'test', 10 * (tn + tp) >= 9 * row_count, NULL) AS meets_target
FROM metrics JOIN ({build_roc_auc_query("scored", "model_name, split")}) USING (model_name, split)"""

STAGED_METRICS = f"""
WITH {LABELLED_CTE}, {SPLIT_VALUES_CTE},
stages AS (
    SELECT id, tree_no + 1 AS trees, 1 / (1 + exp(-sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no))) AS p1
    FROM ({build_leaf_query("split_values", "model_name = 'v1'")}))
SELECT split, trees, count(*) AS row_count, avg(((p1 > 0.5)::INT = prod_taken)::INT) AS accuracy,
    avg(-ln(if(prod_taken = 1, p1, 1 - p1))) AS log_loss
FROM labelled JOIN stages ON id.split = split AND id.row_no = row_no GROUP BY split, trees"""
