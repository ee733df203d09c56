"""DuckDB SQL equivalents of the encoding, scaling and splitting queries."""

from tabflow.customers import CUSTOMER_SPEC
from tabflow.queries.inputs_sql import (
    CATEGORIES,
    CATEGORY_PAIRS,
    COMPLETE_PROSPECTS_CTE,
    LABELLED_CTE,
    NUMERIC,
    NUMERIC_PAIRS,
    expand_template,
)

_TRAIN_CTE = "train AS (FROM split_features WHERE split = 'train')"
_SCALE_TEMPLATE = "(# - (SELECT avg(#) FROM train)) / (SELECT if(min(#) < max(#), stddev_pop(#), 1) FROM train)"
_TRAIN_CODES_CTE = f"seen AS (SELECT {expand_template('list(DISTINCT # ORDER BY #) AS #_codes', CATEGORIES)} FROM train)"
_ONE_HOT_TEMPLATE = "[(code = #)::INT FOR code IN #_codes]"
_FOLDS_CTE = f"""{LABELLED_CTE},
ordered AS (
    SELECT *, row_number() OVER own_class AS class_rank, first(row_no) OVER own_class AS class_start
    FROM labelled WHERE split = 'train' WINDOW own_class AS (PARTITION BY prod_taken ORDER BY row_no)),
dealt AS (SELECT prod_taken, ((row_number() OVER (ORDER BY class_start) - 1) % 5)::INT AS fold FROM ordered),
places AS (SELECT *, row_number() OVER (PARTITION BY prod_taken ORDER BY fold) AS class_rank FROM dealt),
folded AS (FROM ordered JOIN places USING (prod_taken, class_rank))"""

LABEL_VOCABULARY = f"""
WITH {COMPLETE_PROSPECTS_CTE}
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code,
    count(*) AS row_count
FROM (SELECT {CATEGORY_PAIRS} FROM complete) GROUP BY feature, category"""

LABEL_ENCODE = f"""
WITH {COMPLETE_PROSPECTS_CTE}
SELECT customer_id, {expand_template("dense_rank() OVER (ORDER BY complete.#::VARCHAR) - 1 AS #", CATEGORIES)}
FROM complete"""

LABEL_ENCODE_ANY_TABLE = """
SELECT o_orderkey, dense_rank() OVER (ORDER BY o_custkey::VARCHAR) - 1 AS customer_code,
    dense_rank() OVER (ORDER BY o_orderstatus) - 1 AS status_code,
    dense_rank() OVER (ORDER BY o_orderpriority) - 1 AS priority_code
FROM orders WHERE o_custkey IS NOT NULL AND o_orderstatus IS NOT NULL AND o_orderpriority IS NOT NULL"""

_DECODE_TEMPLATE = """
    if(# >= 0, (SELECT vocabulary FROM model_inputs WHERE model_name = 'v1' AND feature = '#')[# + 1], NULL) AS #"""
LABEL_DECODE = f"SELECT split, row_no, {expand_template(_DECODE_TEMPLATE, CATEGORIES)} FROM split_features"

STANDARD_SCALE = f"WITH {_TRAIN_CTE} SELECT split, row_no, {expand_template(_SCALE_TEMPLATE + ' AS #', NUMERIC)} FROM split_features"

ONE_HOT = f"""
WITH {_TRAIN_CTE}, {_TRAIN_CODES_CTE}
SELECT split, row_no, {expand_template(_ONE_HOT_TEMPLATE + " AS #", CATEGORIES)} FROM split_features, seen"""

ASSEMBLE_FEATURES = f"""
WITH {_TRAIN_CTE}, {_TRAIN_CODES_CTE}
SELECT split, row_no,
    flatten([[{expand_template(_SCALE_TEMPLATE, NUMERIC)}], {expand_template(_ONE_HOT_TEMPLATE, CATEGORIES)}, [row_index]]) AS features
FROM split_features, seen"""

SPLIT_CLASS_BALANCE = f"""
WITH {COMPLETE_PROSPECTS_CTE},
sizes AS (
    SELECT prod_taken, count(*) AS size, sum(count(*)) OVER () AS total, total - (total + 4) // 5 AS places
    FROM complete GROUP BY prod_taken),
floors AS (SELECT *, size * places // total AS sure, size * places % total AS remainder FROM sizes),
quotas AS (
    SELECT *, sure + (row_number() OVER (ORDER BY remainder DESC, prod_taken) <= places - sum(sure) OVER ())::INT
        AS quota
    FROM floors)
SELECT split, prod_taken, row_count::BIGINT AS row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY split) AS class_pct
FROM (SELECT prod_taken, unnest(['train', 'test']) AS split, unnest([quota, size - quota]) AS row_count FROM quotas)
WHERE row_count > 0"""

STRATIFIED_FOLDS = f"WITH {_FOLDS_CTE} SELECT row_no, prod_taken, fold FROM folded"

FOLD_PREPROCESSING = f"""
WITH {_FOLDS_CTE}
SELECT held_out::INT AS fold, feature, count(*) AS fitted_rows, avg(number) AS center,
    if(min(number) < max(number), stddev_pop(number), 1) AS spread
FROM (SELECT fold AS own_fold, {NUMERIC_PAIRS} FROM folded) JOIN range(5) AS folds(held_out) ON own_fold <> held_out
GROUP BY held_out, feature"""

CLASS_WEIGHTS = f"""
WITH {LABELLED_CTE}
SELECT row_no, prod_taken, if(prod_taken = 1, sum(1 - prod_taken) OVER () / sum(prod_taken) OVER (), 1) AS weight
FROM labelled WHERE split = 'train'"""

INPUT_EXAMPLE = f"""
WITH {LABELLED_CTE}
SELECT row_no, {expand_template("#", CUSTOMER_SPEC.stored_features)} FROM labelled WHERE split = 'train' ORDER BY row_no LIMIT 1"""
