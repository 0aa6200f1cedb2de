-- Uses: paged_order_scan, page_order_timings
SELECT
    run_id,
    page,
    orders_seen AS seen_orders,
    count(order_index) AS accepted_orders,
    orders_seen - count(order_index) AS rejected_orders,
    CAST(sum(count(order_index)) OVER (PARTITION BY run_id ORDER BY page) AS BIGINT) AS running_accepted
FROM paged_order_scan LEFT JOIN page_order_timings USING (run_id, page)
WHERE outcome = 'kept'
GROUP BY run_id, page, orders_seen
