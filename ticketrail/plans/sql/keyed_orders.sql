-- Uses: order_timings
SELECT * FROM order_timings WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL
