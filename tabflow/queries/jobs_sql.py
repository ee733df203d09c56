"""DuckDB reference SQL for the expected output of the batch jobs."""

from tabflow.queries.inputs_sql import (
    CATEGORIES,
    CURRENT_LINES_CTE,
    FEATURES,
    HAS_FEATURES,
    RECORDS_CTE,
    SCORED_REQUESTS_CTE,
    expand_template,
)

REGISTERED_FILES = f"""
WITH {CURRENT_LINES_CTE},
versions AS (SELECT file_name, count(DISTINCT upload_id) AS version_count FROM upload_lines GROUP BY file_name)
SELECT file_name, upload_id, version_count, count(*) AS line_count, sum(strlen(line_text))::BIGINT AS byte_count
FROM current_lines JOIN versions USING (file_name) GROUP BY ALL"""

PUBLISHED_SPLITS = expand_template(
    f"""
    SELECT '#_features' AS output_name, 'published' AS status, count(*) AS row_count,
        {len(FEATURES) + 1} AS column_count, coalesce(sum({" + ".join(FEATURES)}), 0) AS value_sum,
        4 AS published_total
    FROM split_features WHERE split = '#'
    UNION ALL
    SELECT '#_labels', 'published', count(*), 2, coalesce(sum(prod_taken), 0), 4
    FROM split_labels WHERE split = '#'""",
    ("train", "test"),
    " UNION ALL ",
)

PUBLISHED_ROWS = """
SELECT split || '_labels' AS output_name, row_no, prod_taken FROM split_labels
UNION ALL BY NAME
SELECT split || '_features' AS output_name, * EXCLUDE (split, row_index) FROM split_features"""

REQUEST_VERDICTS = f"""
WITH {SCORED_REQUESTS_CTE},
refusals AS (
    SELECT request_id, string_agg(field_name, ',' ORDER BY feature_no) AS violations
    FROM entries WHERE problem IS NOT NULL GROUP BY request_id)
SELECT request_id, customer_id, coalesce(violations, '') AS violations, p1, (p1 > 0.5)::BIGINT AS prediction,
    100 * greatest(p1, 1 - p1) AS confidence_pct, ['other_marketing', 'follow_up'][prediction + 1] AS action
FROM scored LEFT JOIN refusals USING (request_id)"""

# The prepared rows, excluding the split column because it is assigned randomly.
ENCODED_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (customer_id) REPLACE ({expand_template("dense_rank() OVER (ORDER BY records.#) - 1 AS #", CATEGORIES)})
FROM records WHERE prod_taken IS NOT NULL AND {HAS_FEATURES}"""
