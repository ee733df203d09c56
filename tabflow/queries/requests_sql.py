"""DuckDB SQL equivalents of the request validation and conversion queries."""

from tabflow.customers import CUSTOMER_SPEC
from tabflow.queries.inputs_sql import (
    CATEGORY_PAIRS,
    REQUEST_ENTRIES_CTE,
    REQUEST_FIELDS,
)

VALIDATE_REQUESTS = f"""
WITH {REQUEST_ENTRIES_CTE}
SELECT request_id, field_name, section_name, problem, if(problem <> 'missing', number, NULL) AS bad_number,
    choice AS bad_text
FROM entries WHERE problem IS NOT NULL"""

_FLAT_FIELDS = ", ".join(
    f"(max({'choice' if sql_type == 'VARCHAR' else 'number'}) FILTER (field_name = '{name}'))::{sql_type} AS {name}"
    for fields in REQUEST_FIELDS.values()
    for name, sql_type in fields.items()
)
FILL_REQUEST_DEFAULTS = f"""
WITH {REQUEST_ENTRIES_CTE},
filled AS (
    SELECT * REPLACE (
        if(problem = 'missing', default_number, number) AS number,
        if(problem = 'missing', choices[default_number::INT + 1], choice) AS choice)
    FROM entries)
SELECT request_id, {_FLAT_FIELDS}, (count(*) FILTER (problem = 'missing'))::INT AS filled_count,
    bool_and(if(feature_kind = 'numeric', number BETWEEN low AND high, list_contains(choices, choice))) AS all_fit
FROM filled GROUP BY request_id"""

_FLAT_FEATURES = ", ".join(
    f"(max(form_value) FILTER (feature = '{name}'))::{'DOUBLE' if name == 'duration_of_pitch' else 'BIGINT'} AS {name}"
    for name in CUSTOMER_SPEC.stored_features
)
BUILD_RECORDS = f"WITH {REQUEST_ENTRIES_CTE} SELECT request_id, {_FLAT_FEATURES} FROM entries GROUP BY request_id"

ALIGN_TO_MODEL = f"""
WITH {REQUEST_ENTRIES_CTE}
SELECT request_id, list(if(field_name IS NULL, 0, form_value) ORDER BY input_no) AS input_values,
    coalesce(string_agg(feature, ',' ORDER BY input_no) FILTER (field_name IS NULL), '') AS filled_columns
FROM (SELECT request_id FROM requests) JOIN model_inputs ON model_name = 'v0'
LEFT JOIN entries USING (request_id, feature) GROUP BY request_id"""

UNSEEN_CATEGORIES = f"""
SELECT model_name, feature, category, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM prospects) AS row_pct
FROM (SELECT {CATEGORY_PAIRS} FROM prospects) JOIN model_inputs USING (feature)
WHERE treatment = 'one_hot' AND NOT list_contains(vocabulary, category) GROUP BY model_name, feature, category"""

FORM_CODE_MISMATCH = f"""
WITH {REQUEST_ENTRIES_CTE},
offered AS (SELECT feature, unnest(choices) AS choice, unnest(range(len(choices))) AS form_code FROM form_fields),
chosen AS (SELECT feature, choice, count(*) AS request_count FROM entries GROUP BY ALL)
SELECT feature, choice, form_code,
    list_position(vocabulary, if(feature = 'city_tier', choice[6:], choice))::BIGINT - 1 AS model_code,
    vocabulary[form_code + 1] AS read_as, form_code IS NOT DISTINCT FROM model_code AS agrees,
    coalesce(request_count, 0) AS request_count
FROM offered LEFT JOIN (FROM model_inputs WHERE model_name = 'v1') USING (feature)
LEFT JOIN chosen USING (feature, choice)"""
