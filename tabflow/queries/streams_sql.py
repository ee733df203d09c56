"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from tabflow.queries.inputs_sql import (
    REQUEST_ENTRIES_CTE,
    RECORDS_CTE,
    SCORED_REQUESTS_CTE,
)

ACCEPTED_VERDICTS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT request_id, customer_id, channel, p1, (p1 > 0.5)::BIGINT AS prediction,
    if(p1 > 0.5, 'follow_up', 'other_marketing') AS action
FROM scored WHERE p1 IS NOT NULL"""

CURRENT_CUSTOMERS = f"""
WITH {RECORDS_CTE}
SELECT customer_id, upload_id, file_name, line_no, prod_taken, count(*) OVER customer AS record_count
FROM records JOIN current_lines USING (file_name, line_no) WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY upload_id DESC, file_name DESC, line_no DESC) = 1"""

DAILY_VERDICTS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT coalesce(requested_at, received_at)::DATE AS request_day, channel, count(*) AS request_count,
    count(*) - count(p1) AS refused_count, count(*) FILTER (p1 > 0.5) AS likely_count, avg(p1) AS mean_p1
FROM scored GROUP BY ALL"""

VIOLATION_COUNTS = f"""
WITH {REQUEST_ENTRIES_CTE}
SELECT channel, field_name, problem, count(*) AS request_count, max(received_at)::DATE AS last_day
FROM entries JOIN requests USING (request_id) WHERE problem IS NOT NULL GROUP BY ALL"""

LATEST_VERDICTS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT customer_id, request_id, p1, (p1 > 0.5)::BIGINT AS prediction
FROM scored WHERE p1 IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY coalesce(requested_at, received_at) DESC, request_id DESC) = 1"""
