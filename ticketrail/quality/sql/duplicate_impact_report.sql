-- Uses: accepted_orders
WITH marked AS (
    SELECT
        *,
        order_ref IS NULL OR row_number() OVER (
            PARTITION BY order_ref
            ORDER BY loaded_at DESC, period_minutes DESC NULLS LAST, branch_code DESC NULLS LAST
        ) = 1 AS survives
    FROM accepted_orders
)
SELECT
    branch_code,
    count(*) AS reported_orders,
    count(*) FILTER (period_minutes > 15) AS reported_delayed,
    count(*) FILTER (survives) AS unique_orders,
    count(*) FILTER (survives AND period_minutes > 15) AS unique_delayed,
    reported_delayed / nullif(count(period_minutes), 0) AS reported_rate,
    unique_delayed / nullif(count(period_minutes) FILTER (survives), 0) AS unique_rate
FROM marked
WHERE branch_code IS NOT NULL
GROUP BY branch_code
