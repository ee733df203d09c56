"""DuckDB SQL equivalent of the exact split search, evaluating every value as a split candidate."""

from tabflow.queries.inputs_sql import FEATURES, LABELLED_CTE, NUMERIC, expand_template

SPLIT_GAINS = f"""
WITH {LABELLED_CTE},
sums AS (
    SELECT feature, cut, count(*) AS n, sum(if(prod_taken = 1, -2, 0.5))::DOUBLE AS g,
        sum(if(prod_taken = 1, 1, 0.25))::DOUBLE AS h
    FROM (
        SELECT prod_taken, unnest([{expand_template("{feature: '#', cut: #::DOUBLE}", FEATURES)}], recursive := true)
        FROM labelled WHERE split = 'train')
    GROUP BY feature, cut),
sides AS (
    SELECT feature, cut,
        {expand_template(f"if(feature IN {NUMERIC}, sum(#) OVER (own ORDER BY cut), #) AS left_#", ("n", "g", "h"))},
        {expand_template("sum(#) OVER own - left_# AS right_#", ("n", "g", "h"))}
    FROM sums WINDOW own AS (PARTITION BY feature)),
allowed AS (
    SELECT *, pow(left_g, 2) / (left_h + 1) + pow(right_g, 2) / (right_h + 1)
        - pow(left_g + right_g, 2) / (left_h + right_h + 1) AS gain
    FROM sides WHERE left_h >= 1 AND right_h >= 1)
SELECT feature, cut, gain, left_n::BIGINT AS left_rows, right_n::BIGINT AS right_rows,
    -left_g / (left_h + 1) AS left_value, -right_g / (right_h + 1) AS right_value
FROM (SELECT *, max(gain) OVER (PARTITION BY feature) AS peak FROM allowed)
WHERE gain >= peak - 1e-9 * abs(peak) QUALIFY cut = min(cut) OVER (PARTITION BY feature)"""
