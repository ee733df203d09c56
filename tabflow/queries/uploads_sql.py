"""DuckDB SQL equivalents of the queries on uploaded files."""

from tabflow.customers import CUSTOMER_SPEC
from tabflow.queries.inputs_sql import (
    CELLS_CTE,
    FEATURES,
    NUMERIC,
    RECORDS_CTE,
    expand_template,
)

CSV_SCAN = f"WITH {RECORDS_CTE} FROM records"

CSV_INFER_TYPES = rf"""
WITH {CELLS_CTE}
SELECT file_name, column_no, column_name,
    CASE WHEN count(cell) > count(number) THEN 'string'
         WHEN bool_and(regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL)
              FILTER (cell IS NOT NULL) THEN 'bigint'
         ELSE 'double' END AS inferred_type,
    count(cell) AS present_count, count(line_no) - count(cell) AS missing_count
FROM header LEFT JOIN cells USING (file_name, column_no, column_name) GROUP BY ALL"""

INFERRED_CELLS = f"""
WITH {CELLS_CTE}
SELECT file_name, line_no, column_no, column_name, inferred_type,
    if(inferred_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS bigint_value,
    if(inferred_type = 'double', number, NULL) AS double_value,
    if(inferred_type = 'string', cell, NULL) AS string_value
FROM cells JOIN ({CSV_INFER_TYPES}) USING (file_name, column_no, column_name)"""

CSV_QUARANTINE = f"""
WITH {RECORDS_CTE}
SELECT file_name, line_no, upload_id, coalesce(flaw, 'bad_value') AS reason, bad_columns, line_text
FROM data_lines LEFT JOIN typed_lines USING (file_name, line_no)
WHERE flaw <> 'empty' OR bad_columns IS NOT NULL"""

RESOLVE_COLUMNS = f"""
WITH {CELLS_CTE},
declared AS (SELECT file_name, unnest({list(CUSTOMER_SPEC.required)}) AS column_name FROM header WHERE column_no = 0),
roles AS (
    SELECT file_name, column_name, column_no, column_no IS NOT NULL AS present,
        list_position({list(FEATURES)}, column_name) AS feature_no,
        CASE WHEN column_name IN ('customer_id', 'Unnamed: 0') THEN 'dropped'
             WHEN column_name = 'prod_taken' THEN 'label'
             WHEN feature_no <= {len(NUMERIC)} THEN 'numeric'
             WHEN feature_no IS NOT NULL THEN 'category' ELSE 'undeclared' END AS column_role,
        present AND column_role NOT IN ('dropped', 'label') AS is_input
    FROM header FULL JOIN declared USING (file_name, column_name))
SELECT file_name, column_name, column_role, present,
    if(is_input, row_number() OVER (
        PARTITION BY file_name, is_input ORDER BY feature_no NULLS LAST, column_no), NULL)::INT AS input_no,
    bool_or(column_role = 'label' AND present) OVER (PARTITION BY file_name) AS has_label
FROM roles"""

DROPPED_ROW_AUDIT = f"""
WITH {RECORDS_CTE},
assessed AS (SELECT file_name, line_no, {expand_template("# IS NOT NULL", CUSTOMER_SPEC.required, " AND ")} AS is_kept FROM records)
SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (flaw = 'empty') AS empty_lines,
    count(line_no) FILTER (line_text <> '' AND is_kept IS NULL) AS bad_lines,
    count(*) FILTER (NOT is_kept) AS incomplete_rows, count(*) FILTER (is_kept) AS kept_rows
FROM (SELECT DISTINCT file_name FROM upload_lines)
LEFT JOIN data_lines USING (file_name) LEFT JOIN assessed USING (file_name, line_no) GROUP BY file_name"""
