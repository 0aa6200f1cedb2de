-- Uses: branch_total_count, branch_delayed_count
SELECT branch_total_count.*, coalesce(delayed_orders, 0) AS delayed_orders
FROM branch_total_count LEFT JOIN branch_delayed_count USING (branch_code)
