-- Uses: paged_order_scan, page_order_timings
WITH per_run AS (
    SELECT
        run_id,
        account_id,
        business_date,
        count(orders_seen) AS kept_pages,
        CAST(coalesce(sum(orders_seen), 0) AS BIGINT) AS seen_orders
    FROM fetch_runs JOIN paged_order_scan USING (run_id)
    GROUP BY ALL
)
SELECT
    per_run.*,
    count(order_index) AS accepted_orders,
    count(period_minutes) AS valid_orders,
    count(order_index) FILTER (period_minutes IS NULL) AS invalid_orders,
    count(order_index) FILTER (branch_id IS NULL OR branch_name IS NULL) AS unkeyed_orders,
    CASE
        WHEN count(order_index) = 0 THEN 'no_orders'
        WHEN count(period_minutes) = 0 THEN 'no_valid_orders'
        ELSE 'report'
    END AS verdict
FROM per_run LEFT JOIN page_order_timings USING (run_id)
GROUP BY ALL
