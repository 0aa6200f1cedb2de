-- Uses: order_timings
SELECT * FROM order_timings
