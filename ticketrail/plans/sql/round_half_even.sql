-- Uses: tickets, branch_report_full
SELECT
    branch_code,
    branch_name,
    delayed_orders / valid_orders * 100 AS exact_pct_delayed,
    pct_delayed,
    avg(period_minutes) AS exact_mean_minutes,
    average_duration_orders
FROM tickets JOIN branch_report_full USING (branch_code, branch_name)
GROUP BY ALL
