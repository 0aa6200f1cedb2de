-- The accepted orders of the latest run with a valid order, per account and date.
-- Uses: page_orders
SELECT *
FROM page_orders
WHERE reject_reason IS NULL
QUALIFY (started_at, run_id) = max((started_at, run_id)) FILTER (period_minutes IS NOT NULL)
    OVER (PARTITION BY attempts, account_id, run_date)
