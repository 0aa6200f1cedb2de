-- Uses: join_invalid_counts, branch_delayed_count, branch_mean_duration
SELECT
    join_invalid_counts.*,
    total_orders - invalid_orders AS valid_orders,
    coalesce(delayed_orders, 0) AS delayed_orders,
    average_duration_orders
FROM join_invalid_counts
LEFT JOIN branch_delayed_count USING (branch_code)
LEFT JOIN branch_mean_duration USING (branch_code)
