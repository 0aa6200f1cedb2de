-- Uses: tickets
SELECT
    branch_code,
    count(*) AS timed_orders,
    quantile_cont(period_minutes, 0.5) AS p50_minutes,
    quantile_cont(period_minutes, 0.9) AS p90_minutes,
    quantile_cont(period_minutes, 0.95) AS p95_minutes,
    quantile_cont(period_minutes, 0.99) AS p99_minutes,
    max(period_minutes) AS max_minutes
FROM tickets
GROUP BY branch_code
