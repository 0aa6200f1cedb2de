-- Uses: accepted_orders
WITH gaps AS (
    SELECT
        *,
        kitchen_received - lag(kitchen_received) OVER (PARTITION BY branch_code ORDER BY kitchen_received) AS gap
    FROM accepted_orders
    WHERE branch_code IS NOT NULL AND kitchen_received IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 600 SECOND) OVER (PARTITION BY branch_code ORDER BY kitchen_received)
            AS rush_no
    FROM gaps
)
SELECT
    branch_code,
    min(kitchen_received) AS first_received,
    max(kitchen_received) AS last_received,
    count(*) AS rush_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders
FROM numbered
GROUP BY branch_code, rush_no
HAVING rush_orders >= 3
