-- Uses: branch_report_full
SELECT branch_code, branch_name, total_orders, invalid_orders, total_orders - invalid_orders AS valid_orders
FROM branch_report_full
