-- Uses: backfill_timed_reports
SELECT * FROM backfill_timed_reports WHERE business_date = DATE '2024-04-08' - 1
