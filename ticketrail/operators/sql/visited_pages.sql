-- Each run walked page by page, once with three attempts per page and once with a single one.
-- Uses: decoded_responses
WITH RECURSIVE tries AS (
    SELECT *, attempts = 1 OR status_code IS DISTINCT FROM 429 AS is_answer
    FROM (SELECT *, unnest([1, 3]) AS attempts FROM decoded_responses)
    WHERE attempt <= attempts
),
answers AS MATERIALIZED (
    SELECT
        * EXCLUDE (orders),
        len(orders) AS orders_seen,
        CASE
            WHEN NOT is_answer THEN 'skipped'
            WHEN orders IS NOT NULL AND current_page IS NOT NULL AND last_page IS NOT NULL THEN 'kept'
            WHEN coalesce(status_code, 200) = 200 THEN 'crashed'
            ELSE 'failed'
        END AS answer
    FROM tries
    QUALIFY row_number() OVER (PARTITION BY attempts, run_id, page ORDER BY NOT is_answer, attempt) = 1
),
walk AS (
    SELECT unnest([1, 3]) AS attempts, run_id, 1 AS page FROM fetch_runs
    UNION ALL
    SELECT attempts, run_id, page + 1
    FROM walk JOIN answers USING (attempts, run_id, page)
    WHERE answer = 'skipped' OR (answer = 'kept' AND current_page < last_page)
)
SELECT
    *,
    CASE WHEN answer = 'kept' AND bool_or(answer = 'crashed') OVER (PARTITION BY attempts, run_id)
        THEN 'lost'
        ELSE coalesce(answer, 'unlogged')
    END AS outcome
FROM walk LEFT JOIN answers USING (attempts, run_id, page)
