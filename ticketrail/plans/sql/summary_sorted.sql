-- Uses: backfill_reports
SELECT * FROM backfill_reports ORDER BY business_date, branch_code, branch_name
