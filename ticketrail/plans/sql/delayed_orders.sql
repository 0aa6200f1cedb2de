-- Uses: order_timings
SELECT *, round(period_minutes - 15, 2) AS minutes_over FROM order_timings WHERE period_minutes > 15
