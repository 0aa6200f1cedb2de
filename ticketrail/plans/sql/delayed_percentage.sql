-- Uses: branch_report_full
SELECT branch_code, branch_name, valid_orders, delayed_orders, pct_delayed FROM branch_report_full
