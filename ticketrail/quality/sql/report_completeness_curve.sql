-- Uses: accepted_orders
SELECT
    business_date,
    wait_hours,
    count(*) FILTER (loaded_at <= business_date + to_hours(21 + wait_hours)) AS loaded_orders,
    count(*) AS total_orders,
    loaded_orders / total_orders AS loaded_share
FROM (SELECT *, unnest([0, 3, 6, 12, 24, 48, 96, 168]) AS wait_hours FROM accepted_orders)
WHERE business_date IS NOT NULL
GROUP BY business_date, wait_hours
