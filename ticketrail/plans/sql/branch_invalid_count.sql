-- Uses: branch_report_full
SELECT branch_code, branch_name, invalid_orders FROM branch_report_full WHERE invalid_orders > 0
