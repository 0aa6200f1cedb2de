-- Uses: branch_report_full
SELECT branch_code, branch_name, total_orders FROM branch_report_full
