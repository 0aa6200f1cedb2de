-- Uses: order_timings, page_order_timings, json_line_outcomes
SELECT 'export' AS source, * FROM order_timings
UNION ALL
SELECT 'api', * EXCLUDE (run_id, page, order_index) FROM page_order_timings
UNION ALL
SELECT
    'file', order_ref, branch_id, branch_name, exc_vat_price, business_date, kitchen_received, kitchen_done,
    period_minutes
FROM json_line_outcomes
WHERE outcome IN ('valid', 'invalid')
