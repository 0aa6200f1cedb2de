-- Uses: tickets
SELECT
    branch_code,
    coalesce(order_type, 0) AS order_type,
    count(*) AS timed_orders,
    avg(date_diff('second', created_utc, received_utc) / 60) AS mean_wait_minutes,
    avg(period_minutes) AS mean_kitchen_minutes,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    count(*) FILTER (period_minutes <= 15 AND date_diff('second', created_utc, done_utc) > 900) AS hidden_delays
FROM tickets
WHERE created_utc IS NOT NULL
GROUP BY ALL
