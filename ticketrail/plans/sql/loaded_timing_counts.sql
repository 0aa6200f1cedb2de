-- What the timing table holds per date, however its files are laid out.
-- Uses: accepted_orders
SELECT
    business_date,
    count(DISTINCT load_date) AS load_batches,
    count(*) AS total_orders,
    count(period_minutes) AS valid_orders,
    avg(period_minutes) AS mean_minutes
FROM accepted_orders
GROUP BY business_date
