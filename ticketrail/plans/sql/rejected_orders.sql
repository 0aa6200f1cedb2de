-- Uses: page_orders
SELECT run_id, page, order_index, order_ref, reject_reason
FROM page_orders
WHERE attempts = 3 AND reject_reason IS NOT NULL
