-- Uses: tickets
SELECT
    branch_code,
    time_bucket(INTERVAL 15 MINUTE, kitchen_done) - to_minutes(earlier_by) AS window_start,
    count(*) AS timed_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier_by FROM tickets)
WHERE loaded_at <= done_utc + INTERVAL 6 HOUR
GROUP BY ALL
HAVING timed_orders >= 3 AND delayed_orders > timed_orders / 2
