-- Uses: stream_daily_report, reportable_dates
SELECT * FROM stream_daily_report SEMI JOIN reportable_dates USING (business_date)
