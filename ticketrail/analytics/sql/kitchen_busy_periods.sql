-- Uses: open_spans
WITH beginnings AS (
    SELECT DISTINCT branch_code, kitchen_received AS busy_from
    FROM open_spans
    QUALIFY coalesce(kitchen_received > max(kitchen_done) OVER (
        PARTITION BY branch_code ORDER BY kitchen_received
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ), true)
)
SELECT
    s.branch_code,
    busy_from,
    max(kitchen_done) AS busy_until,
    count(*) AS timed_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders
FROM open_spans AS s
ASOF JOIN beginnings AS b ON s.branch_code = b.branch_code AND s.kitchen_received >= b.busy_from
GROUP BY ALL
