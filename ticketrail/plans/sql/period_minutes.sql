-- Uses: accepted_orders
SELECT order_ref, date_diff('second', received_utc, done_utc) AS period_seconds, period_minutes
FROM accepted_orders
