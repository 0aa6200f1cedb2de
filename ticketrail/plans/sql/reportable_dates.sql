-- Uses: accepted_orders
SELECT DISTINCT business_date
FROM accepted_orders
WHERE business_date IS NOT NULL AND period_minutes IS NOT NULL
