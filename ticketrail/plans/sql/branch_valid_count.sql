-- Uses: branch_report_full
SELECT branch_code, branch_name, valid_orders FROM branch_report_full WHERE valid_orders > 0
