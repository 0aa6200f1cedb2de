-- Uses: export_rows
SELECT order_ref, kitchen_received_at, kitchen_done_at, received_utc, done_utc, has_unreadable_time
FROM export_rows
