"""Shared DuckDB SQL fragments: common table expressions (CTEs) and column lists."""

from tabflow.customers import CUSTOMER_SPEC
from tabflow.functions.csv_cells import MISSING_TOKENS

NUMERIC = CUSTOMER_SPEC.numeric
CATEGORIES = CUSTOMER_SPEC.categorical
FEATURES = CUSTOMER_SPEC.features


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


MISSING_TOKENS_SQL = expand_template("'#'", MISSING_TOKENS)
HAS_FEATURES = f"{expand_template('NOT isnan(#)', NUMERIC, ' AND ')} AND {expand_template('# IS NOT NULL', CATEGORIES, ' AND ')}"
CATEGORY_PAIRS = f"""unnest([{expand_template("{feature: '#', category: #::VARCHAR}", CATEGORIES)}], recursive := true)"""
NUMERIC_PAIRS = f"""unnest([{expand_template("{feature: '#', number: #::DOUBLE}", NUMERIC)}], recursive := true)"""
CONFUSION_COUNTS = """
    count(*) FILTER (prod_taken = 0 AND p1 <= 0.5) AS tn, count(*) FILTER (prod_taken = 0 AND p1 > 0.5) AS fp,
    count(*) FILTER (prod_taken = 1 AND p1 <= 0.5) AS fn, count(*) FILTER (prod_taken = 1 AND p1 > 0.5) AS tp"""
METRIC_EXPRESSIONS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""

COMPLETE_PROSPECTS_CTE = (
    f"complete AS (FROM prospects WHERE prod_taken IS NOT NULL AND {HAS_FEATURES})"
)
VALID_SCORES_CTE = "usable AS (SELECT DISTINCT * FROM run_scores WHERE prod_taken IS NOT NULL AND NOT isnan(p1))"
LABELLED_CTE = """
labelled AS (
    FROM split_features JOIN (
        FROM split_labels QUALIFY count(*) OVER (PARTITION BY split, row_no) = 1
    ) USING (split, row_no))"""

CURRENT_LINES_CTE = """
current_lines AS (FROM upload_lines QUALIFY upload_id = max(upload_id) OVER (PARTITION BY file_name))"""

CELLS_CTE = rf"""{CURRENT_LINES_CTE},
split_lines AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        [if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2])
         FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] AS texts
    FROM current_lines),
header AS (
    SELECT file_name, column_no, len(texts) AS width,
        if(texts[column_no + 1] = '', 'Unnamed: ' || column_no, texts[column_no + 1]) AS column_name
    FROM (SELECT *, unnest(range(len(texts)))::INT AS column_no FROM split_lines WHERE line_no = 1)),
data_lines AS (
    SELECT split_lines.*,
        CASE WHEN line_text = '' THEN 'empty' WHEN NOT well_quoted THEN 'quoting'
             WHEN len(texts) > width THEN 'extra_cells' END AS flaw
    FROM split_lines JOIN header USING (file_name) WHERE line_no > 1 AND column_no = 0),
cells AS (
    SELECT file_name, line_no, column_no, column_name,
        if(texts[column_no + 1] IN ({MISSING_TOKENS_SQL}), NULL, texts[column_no + 1]) AS cell,
        if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS number
    FROM data_lines JOIN header USING (file_name) WHERE flaw IS NULL)"""

_TYPED_CELLS = ", ".join(
    f"max({'number' if name in NUMERIC else 'cell'}) FILTER (column_name = '{name}') AS {name}"
    for name in CUSTOMER_SPEC.stored_features
)
RECORDS_CTE = f"""{CELLS_CTE},
typed_lines AS (
    SELECT file_name, line_no,
        string_agg(column_name, ',' ORDER BY column_no) FILTER (cell IS NOT NULL AND NOT coalesce(CASE
            WHEN column_name = 'prod_taken' THEN number IN (0, 1)
            WHEN column_name = 'customer_id' THEN number % 1 = 0 AND try_cast(cell AS BIGINT) IS NOT NULL
            WHEN column_name IN ({expand_template("'#'", NUMERIC)}) THEN number IS NOT NULL
            ELSE true END, false)) AS bad_columns,
        max(try_cast(cell AS BIGINT)) FILTER (column_name = 'customer_id') AS customer_id,
        max(try_cast(number AS BIGINT)) FILTER (column_name = 'prod_taken') AS prod_taken,
        {_TYPED_CELLS}
    FROM cells GROUP BY file_name, line_no),
records AS (SELECT * EXCLUDE (bad_columns) FROM typed_lines WHERE bad_columns IS NULL)"""

# Request schema: the fields in each section and their SQL types.
REQUEST_FIELDS = {
    "customer_data": {
        "age": "BIGINT",
        "gender": "VARCHAR",
        "marital_status": "VARCHAR",
        "occupation": "VARCHAR",
        "designation": "VARCHAR",
        "monthly_income": "BIGINT",
        "city_tier": "VARCHAR",
        "number_of_trips": "BIGINT",
        "passport": "BIGINT",
        "own_car": "BIGINT",
    },
    "travel_data": {
        "number_of_persons": "BIGINT",
        "number_of_children": "BIGINT",
        "preferred_property_star": "BIGINT",
    },
    "interaction_data": {
        "type_of_contact": "VARCHAR",
        "product_pitched": "VARCHAR",
        "pitch_satisfaction_score": "BIGINT",
        "number_of_followups": "BIGINT",
        "duration_of_pitch": "DOUBLE",
    },
}
_REQUEST_ENTRIES_UNION = " UNION ALL BY NAME ".join(
    f"SELECT request_id, '{name}' AS field_name, "
    f"{section}.{name} AS {'choice' if sql_type == 'VARCHAR' else 'number'} FROM requests"
    for section, fields in REQUEST_FIELDS.items()
    for name, sql_type in fields.items()
)
REQUEST_ENTRIES_CTE = f"""
requests AS (SELECT DISTINCT * EXCLUDE (remarks) FROM score_requests),
entries AS (
    SELECT *,
        CASE WHEN choice IS NULL AND coalesce(isnan(number), true) THEN 'missing'
             WHEN number < low THEN 'below' WHEN number > high THEN 'above'
             WHEN NOT list_contains(choices, choice) THEN 'unlisted' END AS problem,
        if(feature_kind = 'numeric', number, coalesce(list_position(choices, choice) - 1, 0)) AS form_value
    FROM ({_REQUEST_ENTRIES_UNION}) JOIN form_fields USING (field_name))"""

ACCEPTED_VALUES_CTE = f"""{REQUEST_ENTRIES_CTE},
accepted AS (FROM entries QUALIFY count(problem) OVER (PARTITION BY request_id) = 0),
accepted_values AS (
    SELECT request_id AS id, feature, number, if(feature = 'city_tier', choice[6:], choice) AS category
    FROM accepted)"""

SPLIT_VALUES_CTE = f"""
split_values AS (
    SELECT {{split: split, row_no: row_no}} AS id, NULL::VARCHAR AS category,
        unnest([{expand_template("{feature: '#', number: #::DOUBLE}", (*FEATURES, "row_index"))}], recursive := true)
    FROM split_features)"""


def build_leaf_query(values_table: str, model_filter: str) -> str:
    """Build a query for the leaf each ``id`` reaches in every tree of the models matching ``model_filter``.

    ``values_table`` names a long-format table of ``id``, ``feature`` and either a ``number`` or a ``category`` string.
    """
    return f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT row_number() OVER () AS vector_no, id, model_name, list(
            if(category IS NOT NULL, coalesce(list_position(vocabulary, category), 0) - 1,
               if(treatment = 'one_hot', coalesce(number, 0), (coalesce(number, 0) - center) / spread))
            ORDER BY input_no) AS x
        FROM (SELECT DISTINCT id FROM {values_table}) JOIN model_inputs ON {model_filter}
        LEFT JOIN {values_table} USING (id, feature) GROUP BY id, model_name),
    tests AS MATERIALIZED (FROM model_nodes JOIN model_inputs USING (model_name, feature) WHERE NOT is_leaf),
    walk AS (
        SELECT vector_no, model_name, tree_no, node_no
        FROM vectors JOIN model_nodes USING (model_name) WHERE node_no = 1
        UNION ALL
        SELECT vector_no, walk.model_name, tree_no, 2 * node_no
            + (if(treatment = 'one_hot', (x[input_no] = category_code)::INT, x[input_no]) >= threshold)::INT
        FROM walk JOIN tests USING (model_name, tree_no, node_no) JOIN vectors USING (vector_no))
    SELECT id, walk.model_name, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (model_name, tree_no, node_no) JOIN vectors USING (vector_no) WHERE is_leaf"""


def build_probability_query(
    values_table: str, model_filter: str = "model_name = 'v1'"
) -> str:
    """Build a query for ``p1`` per ``id`` and ``model_name``. See ``build_leaf_query`` for the arguments."""
    return f"""
    SELECT id, model_name, 1 / (1 + exp(-sum(leaf_value))) AS p1
    FROM ({build_leaf_query(values_table, model_filter)}) GROUP BY id, model_name"""


def build_roc_auc_query(scores_table: str, group_by: str) -> str:
    """Build a query for each group's class counts and ``roc_auc``, using the rank-sum formula."""
    return f"""
    SELECT {group_by}, count(*) FILTER (prod_taken = 1) AS buyers, count(*) FILTER (prod_taken = 0) AS non_buyers,
        (sum(mid_rank * prod_taken) - buyers * (buyers + 1) / 2) / nullif(buyers * non_buyers, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p1)
            + (count(*) OVER (PARTITION BY {group_by}, p1) - 1) / 2 AS mid_rank
        FROM {scores_table})
    GROUP BY {group_by}"""


SCORED_REQUESTS_CTE = f"""{ACCEPTED_VALUES_CTE},
scored AS (SELECT requests.*, p1 FROM requests LEFT JOIN ({build_probability_query("accepted_values")}) ON id = request_id)"""
