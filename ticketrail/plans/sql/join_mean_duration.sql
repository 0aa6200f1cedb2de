-- Uses: branch_total_count, branch_mean_duration
SELECT branch_total_count.*, average_duration_orders
FROM branch_total_count LEFT JOIN branch_mean_duration USING (branch_code)
