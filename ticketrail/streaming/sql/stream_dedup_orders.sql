-- Uses: order_timings
SELECT DISTINCT * FROM order_timings WHERE order_ref IS NOT NULL
UNION ALL
SELECT * FROM order_timings WHERE order_ref IS NULL
