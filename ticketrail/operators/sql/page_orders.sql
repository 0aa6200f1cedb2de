-- The accepted and rejected orders on kept pages, with their run.
-- Uses: visited_pages, json_orders
SELECT attempts, run_id, page, account_id, started_at, fetch_runs.business_date AS run_date, json_orders.*
FROM visited_pages
JOIN fetch_runs USING (run_id)
JOIN json_orders USING (response_id)
WHERE outcome = 'kept'
