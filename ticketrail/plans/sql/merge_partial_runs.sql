-- Uses: page_order_timings
SELECT page_order_timings.* EXCLUDE (page, order_index)
FROM page_order_timings JOIN fetch_runs USING (run_id)
WHERE order_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY (started_at, run_id, page, order_index) DESC) = 1
