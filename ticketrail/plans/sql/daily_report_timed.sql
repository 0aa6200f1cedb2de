-- Uses: reported_page_orders
SELECT
    account_id,
    run_date AS business_date,
    run_id,
    branch_id AS branch_code,
    branch_name,
    count(*) AS total_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    round_even(delayed_orders / total_orders * 100 * 100, 0) / 100 AS pct_delayed,
    round_even(sum(round(period_minutes * 100)) / total_orders, 0) / 100 AS average_duration_orders
FROM reported_page_orders
WHERE attempts = 1 AND branch_id IS NOT NULL AND branch_name IS NOT NULL AND period_minutes IS NOT NULL
GROUP BY account_id, run_date, run_id, branch_id, branch_name
