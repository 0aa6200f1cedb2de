-- Uses: accepted_orders
WITH dark AS (
    SELECT
        branch_code,
        business_date,
        count(*) AS orders,
        business_date - CAST(row_number() OVER (PARTITION BY branch_code ORDER BY business_date) AS INTEGER)
            AS island
    FROM accepted_orders
    WHERE branch_code IS NOT NULL AND business_date IS NOT NULL
    GROUP BY branch_code, business_date
    HAVING count(period_minutes) = 0
)
SELECT
    branch_code,
    min(business_date) AS first_date,
    max(business_date) AS last_date,
    count(*) AS dark_days,
    CAST(sum(orders) AS BIGINT) AS untimed_orders
FROM dark
GROUP BY branch_code, island
