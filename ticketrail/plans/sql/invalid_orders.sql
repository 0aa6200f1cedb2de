-- Uses: order_timings
SELECT * FROM order_timings WHERE period_minutes IS NULL
