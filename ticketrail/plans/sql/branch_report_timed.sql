-- Uses: branch_report_full
SELECT
    branch_code, branch_name, valid_orders AS total_orders, delayed_orders, pct_delayed,
    average_duration_orders
FROM branch_report_full
WHERE valid_orders > 0
