-- Uses: accepted_orders
SELECT
    branch_code,
    branch_name,
    count(*) AS total_orders,
    count(*) FILTER (period_minutes IS NULL) AS invalid_orders,
    count(period_minutes) AS valid_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    if(valid_orders = 0, 0, round_even(delayed_orders / valid_orders * 100 * 100, 0) / 100) AS pct_delayed,
    round_even(sum(round(period_minutes * 100)) / valid_orders, 0) / 100 AS average_duration_orders
FROM accepted_orders
WHERE branch_code IS NOT NULL AND branch_name IS NOT NULL
GROUP BY branch_code, branch_name
