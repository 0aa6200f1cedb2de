-- Uses: paged_order_scan, run_totals
WITH coverage AS (
    SELECT
        run_id,
        max(last_page) AS announced_pages,
        min_by(outcome, page) FILTER (outcome <> 'kept') AS first_problem
    FROM paged_order_scan
    GROUP BY run_id
)
SELECT
    account_id,
    business_date,
    run_id,
    first_problem,
    kept_pages,
    CAST(announced_pages AS BIGINT) AS announced_pages,
    accepted_orders,
    max(accepted_orders) OVER same_day AS most_orders_of_a_run
FROM run_totals JOIN fetch_runs USING (run_id, account_id, business_date) JOIN coverage USING (run_id)
WHERE verdict = 'report'
WINDOW same_day AS (PARTITION BY account_id, business_date)
QUALIFY row_number() OVER (same_day ORDER BY started_at DESC, run_id DESC) = 1 AND first_problem IS NOT NULL
