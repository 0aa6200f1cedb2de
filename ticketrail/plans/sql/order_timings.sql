-- Uses: accepted_orders
SELECT
    order_ref, branch_id, branch_name, exc_vat_price, business_date, kitchen_received, kitchen_done,
    period_minutes
FROM accepted_orders
