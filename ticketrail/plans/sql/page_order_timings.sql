-- Uses: page_orders
SELECT
    run_id, page, order_index, order_ref, branch_id, branch_name, exc_vat_price, business_date,
    kitchen_received, kitchen_done, period_minutes
FROM page_orders
WHERE attempts = 3 AND reject_reason IS NULL
