-- Uses: branch_report_full
SELECT branch_code, branch_name, invalid_orders, delayed_orders FROM branch_report_full
