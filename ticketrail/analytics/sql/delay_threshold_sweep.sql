-- Uses: tickets
SELECT
    branch_code,
    CAST(threshold AS INTEGER) AS threshold_minutes,
    count(*) FILTER (period_minutes <= threshold AND (threshold = 0 OR period_minutes > threshold - 5))
        AS bin_orders,
    count(*) FILTER (period_minutes > threshold) AS delayed_orders,
    delayed_orders / count(*) AS delay_rate
FROM (SELECT *, unnest(range(0, 61, 5)) AS threshold FROM tickets)
GROUP BY branch_code, threshold
