-- Uses: tickets
WITH cells AS (
    SELECT
        branch_code,
        CAST(isodow(kitchen_received) AS INTEGER) AS weekday_no,
        CAST(hour(kitchen_received) AS INTEGER) AS hour_of_day,
        count(*) AS timed_orders,
        count(*) FILTER (period_minutes > 15) AS delayed_orders,
        delayed_orders / timed_orders AS delay_rate,
        avg(period_minutes) AS mean_minutes
    FROM tickets
    GROUP BY branch_code, weekday_no, hour_of_day
)
SELECT *, delayed_orders / nullif(sum(delayed_orders) OVER (PARTITION BY branch_code), 0) AS share_of_delays
FROM cells
