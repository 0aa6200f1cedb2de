-- Uses: accepted_orders
SELECT
    order_ref,
    received_utc,
    kitchen_received,
    date_diff('second', received_utc, kitchen_received) AS utc_offset_seconds
FROM accepted_orders
