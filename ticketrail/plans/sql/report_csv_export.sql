-- Uses: order_timings, reportable_dates
SELECT if(period_minutes IS NULL, 'Invalid Orders', 'Valid Orders') AS sheet, *
FROM order_timings SEMI JOIN reportable_dates USING (business_date)
