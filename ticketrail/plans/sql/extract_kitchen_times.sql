-- Uses: export_rows
SELECT order_ref, kitchen_received_at, kitchen_done_at FROM export_rows
