-- Uses: tickets
WITH weekly AS (
    SELECT
        CAST(date_trunc('week', business_date) AS DATE) AS week_start,
        branch_code,
        count(*) AS timed_orders,
        count(*) FILTER (period_minutes > 15) AS delayed_orders,
        delayed_orders / timed_orders AS delay_rate
    FROM tickets
    WHERE business_date IS NOT NULL
    GROUP BY week_start, branch_code
    HAVING timed_orders >= 10
),
placed AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY delay_rate) AS place FROM weekly)
SELECT placed.*, previous.place AS previous_place
FROM placed
LEFT JOIN placed AS previous
    ON previous.branch_code = placed.branch_code AND previous.week_start = placed.week_start - 7
