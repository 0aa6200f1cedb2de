-- Uses: backfill_timed_reports, valid_orders
SELECT 'summary' AS report_table, business_date, count(*) AS stored_rows FROM backfill_timed_reports GROUP BY ALL
UNION ALL
SELECT 'timed_orders', business_date, count(*) FROM valid_orders WHERE business_date IS NOT NULL GROUP BY ALL
