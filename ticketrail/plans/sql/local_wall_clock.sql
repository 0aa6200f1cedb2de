-- Uses: accepted_orders
SELECT order_ref, business_date, kitchen_received, kitchen_done FROM accepted_orders
