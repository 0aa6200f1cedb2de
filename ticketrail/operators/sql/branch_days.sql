-- Tickets summed per branch and business date.
-- Uses: tickets
SELECT
    branch_code,
    business_date,
    count(*) AS timed_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    sum(exact_minutes) AS total_minutes
FROM tickets
WHERE business_date IS NOT NULL
GROUP BY ALL
