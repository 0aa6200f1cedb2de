-- Uses: branch_report_full
SELECT branch_code, branch_name, delayed_orders FROM branch_report_full WHERE delayed_orders > 0
