-- Uses: accepted_orders
WITH located AS (
    SELECT o.*, CAST(date_trunc('week', business_date) AS DATE) AS week_start, coalesce(city, 'unknown') AS city
    FROM accepted_orders AS o LEFT JOIN branches USING (branch_key)
    WHERE business_date IS NOT NULL
)
SELECT
    CASE grouping(account_id, city) WHEN 0 THEN 'city' WHEN 1 THEN 'account' ELSE 'all' END AS grain,
    week_start,
    account_id,
    city,
    count(*) AS total_orders,
    count(period_minutes) AS valid_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    count(DISTINCT branch_key) AS active_branches,
    delayed_orders / nullif(valid_orders, 0) AS delay_rate,
    avg(period_minutes) AS mean_minutes
FROM located
GROUP BY week_start, ROLLUP (account_id, city)
