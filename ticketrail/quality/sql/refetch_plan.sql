-- Uses: paged_order_scan
WITH results AS (
    SELECT
        fetch_runs.*,
        min(page) FILTER (outcome <> 'kept') AS problem_page,
        min_by(outcome, page) FILTER (outcome <> 'kept') AS problem
    FROM fetch_runs JOIN paged_order_scan USING (run_id)
    GROUP BY ALL
),
expected AS (
    SELECT account_id, unnest((SELECT list(DISTINCT business_date) FROM fetch_runs)) AS business_date
    FROM (SELECT DISTINCT account_id FROM fetch_runs)
)
SELECT
    account_id,
    business_date,
    count(run_id) OVER pair AS runs,
    run_id AS last_run_id,
    coalesce(problem_page, 1) AS resume_page,
    coalesce(problem, 'never_run') AS reason
FROM expected LEFT JOIN results USING (account_id, business_date)
WINDOW pair AS (PARTITION BY account_id, business_date)
QUALIFY count(problem) OVER pair = runs AND row_number() OVER (pair ORDER BY started_at DESC, run_id DESC) = 1
