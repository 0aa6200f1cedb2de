-- Uses: accepted_orders
WITH zones AS (
    SELECT branch_key, time_zone AS own_zone
    FROM branches
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
)
SELECT
    order_ref,
    branch_key,
    coalesce(own_zone, 'Asia/Riyadh') AS time_zone,
    timezone(time_zone, timezone('UTC', received_utc)) AS kitchen_received,
    timezone(time_zone, timezone('UTC', done_utc)) AS kitchen_done,
    period_minutes
FROM accepted_orders LEFT JOIN zones USING (branch_key)
