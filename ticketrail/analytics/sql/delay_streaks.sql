-- Uses: tickets
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (period_minutes <= 15) OVER (
            PARTITION BY branch_code, business_date ORDER BY kitchen_received, kitchen_done
        ) AS punctual_so_far
    FROM tickets
    WHERE business_date IS NOT NULL
)
SELECT
    branch_code,
    business_date,
    min(kitchen_received) AS first_received,
    max(kitchen_done) AS last_done,
    count(*) AS streak_orders,
    max(period_minutes) AS worst_minutes
FROM numbered
WHERE period_minutes > 15
GROUP BY branch_code, business_date, punctual_so_far
HAVING streak_orders >= 3
