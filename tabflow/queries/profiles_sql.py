"""DuckDB SQL equivalents of the cleaning and profiling queries."""

from tabflow.customers import CUSTOMER_SPEC
from tabflow.queries.inputs_sql import (
    CATEGORIES,
    CATEGORY_PAIRS,
    COMPLETE_PROSPECTS_CTE,
    FEATURES,
    LABELLED_CTE,
    NUMERIC,
    NUMERIC_PAIRS,
    expand_template,
)

_MISSING_COLUMNS_CTE = f"""
gaps AS (
    SELECT prod_taken, list_sort(list_distinct([
        {expand_template("if(NOT isnan(#), NULL, '#')", ("prod_taken", *NUMERIC))},
        {expand_template("if(# IS NULL, '#', NULL)", CATEGORIES)}])) AS names
    FROM prospects)"""

DROP_INCOMPLETE = (
    f"WITH {COMPLETE_PROSPECTS_CTE} SELECT * EXCLUDE (row_index) FROM complete"
)

MISSING_COUNTS = f"""
WITH {_MISSING_COLUMNS_CTE}
SELECT column_name, count(*) AS missing_count, 100 * count(*) / (SELECT count(*) FROM prospects) AS missing_pct,
    (sum(count(*)) OVER ())::BIGINT AS total_missing
FROM (SELECT unnest(names) AS column_name FROM gaps) GROUP BY column_name"""

MISSING_PATTERNS = f"""
WITH {_MISSING_COLUMNS_CTE}
SELECT coalesce(array_to_string(names, ','), '') AS missing_columns, count(*) AS row_count,
    count(*) FILTER (prod_taken = 1) AS buyers, 100 * count(*) / (SELECT count(*) FROM prospects) AS row_pct
FROM gaps GROUP BY names"""

CATEGORY_CARDINALITY = f"WITH {COMPLETE_PROSPECTS_CTE} " + expand_template(
    """SELECT '#' AS feature, (SELECT count(DISTINCT #) FROM prospects) AS raw_values,
        (SELECT count(DISTINCT #) FROM complete) AS encoded_values""",
    CATEGORIES,
    " UNION ALL ",
)

SEGMENT_CLASS_BALANCE = f"""
WITH {COMPLETE_PROSPECTS_CTE}
SELECT feature, category, count(*) AS row_count, count(*) FILTER (prod_taken = 1) AS buyers,
    100 * buyers / row_count AS buyer_pct, (row_count - buyers) / nullif(buyers, 0) AS imbalance_ratio
FROM (SELECT prod_taken, {CATEGORY_PAIRS} FROM complete) GROUP BY feature, category"""

PROSPECT_DOMAIN_AUDIT = f"""
SELECT feature,
    count(customer_id) FILTER (category IS NULL AND coalesce(isnan(number), true)) AS missing_count,
    count(*) FILTER (number < low) AS below_count,
    count(*) FILTER (number > high AND NOT isnan(number)) AS above_count,
    count(*) FILTER (NOT list_contains(choices, if(feature = 'city_tier', 'Tier ', '') || category))
        AS unlisted_count,
    count(customer_id) - missing_count - below_count - above_count - unlisted_count AS fitting_count
FROM (
    SELECT customer_id, {NUMERIC_PAIRS} FROM prospects
    UNION ALL BY NAME SELECT customer_id, {CATEGORY_PAIRS} FROM prospects)
RIGHT JOIN form_fields USING (feature) GROUP BY feature"""

TABLE_SHAPE = f"""
SELECT split, count(*) AS row_count, (SELECT count(*) - 1 FROM (DESCRIBE split_features))::INT AS column_count,
    {len(NUMERIC)} AS numeric_features, {len(CATEGORIES)} AS category_features
FROM split_features GROUP BY split"""

CLASS_DISTRIBUTION = f"""
WITH {LABELLED_CTE}
SELECT split, count(*) AS row_count, {len(NUMERIC)} AS numeric_features, {len(CATEGORIES)} AS category_features,
    count(*) FILTER (prod_taken = 0) AS non_buyers, count(*) FILTER (prod_taken = 1) AS buyers,
    100 * non_buyers / row_count AS non_buyer_pct, 100 * buyers / row_count AS buyer_pct,
    non_buyers / nullif(buyers, 0) AS imbalance_ratio
FROM labelled GROUP BY split"""

ATTACH_LABELS = f"WITH {LABELLED_CTE} SELECT split, row_no, {expand_template('#', CUSTOMER_SPEC.required)} FROM labelled"

LABEL_PAIRING_AUDIT = """
SELECT split, row_no, coalesce(features, 0) AS feature_rows, coalesce(labels, 0) AS label_rows,
    CASE WHEN features IS NULL THEN 'no_features' WHEN labels IS NULL THEN 'no_label'
         WHEN classes > 1 THEN 'conflicting_labels' ELSE 'repeated_label' END AS problem
FROM (SELECT split, row_no, count(*) AS features FROM split_features GROUP BY ALL)
FULL JOIN (
    SELECT split, row_no, count(*) AS labels, count(DISTINCT prod_taken) AS classes
    FROM split_labels GROUP BY ALL) USING (split, row_no)
WHERE feature_rows <> 1 OR label_rows <> 1"""

SELECT_FEATURES = (
    f"SELECT customer_id, {expand_template('#', FEATURES)}, row_index FROM prospects"
)
