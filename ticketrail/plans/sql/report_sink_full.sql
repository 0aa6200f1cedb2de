-- Uses: backfill_reports, report_csv_export
SELECT 'summary' AS report_table, business_date, count(*) AS stored_rows FROM backfill_reports GROUP BY ALL
UNION ALL
SELECT if(period_minutes IS NULL, 'invalid_orders', 'valid_orders'), business_date, count(*)
FROM report_csv_export
GROUP BY ALL
