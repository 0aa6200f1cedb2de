-- Uses: json_orders
SELECT
    response_id, order_index, order_ref, branch_id, branch_name, exc_vat_price, business_date,
    kitchen_received, kitchen_done, period_minutes
FROM json_orders
WHERE response_id IS NOT NULL AND reject_reason IS NULL
