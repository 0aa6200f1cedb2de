-- Uses: backfill_reports
SELECT
    business_date, branch_code, branch_name, valid_orders AS total_orders, delayed_orders, pct_delayed,
    average_duration_orders
FROM backfill_reports
WHERE valid_orders > 0
