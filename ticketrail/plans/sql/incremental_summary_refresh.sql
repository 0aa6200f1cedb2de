-- Uses: change_rows
SELECT
    order_date AS business_date,
    branch_key,
    count(*) AS total_orders,
    count(period_minutes) AS valid_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    avg(period_minutes) AS mean_minutes
FROM change_rows
WHERE is_latest AND change_type <> 'deleted' AND status = 4 AND NOT has_unreadable_time
    AND branch_key IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_date, branch_key
