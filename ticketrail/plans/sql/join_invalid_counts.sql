-- Uses: branch_total_count, branch_invalid_count
SELECT branch_total_count.*, coalesce(invalid_orders, 0) AS invalid_orders
FROM branch_total_count LEFT JOIN branch_invalid_count USING (branch_code)
