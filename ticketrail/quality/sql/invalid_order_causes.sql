-- Uses: accepted_orders
SELECT
    branch_code,
    CASE
        WHEN meta.pos IS NULL THEN 'no_kitchen_data'
        WHEN received_utc IS NULL AND done_utc IS NULL THEN 'no_times'
        WHEN received_utc IS NULL THEN 'no_received'
        ELSE 'no_done'
    END AS cause,
    count(*) AS invalid_orders,
    count(*) / max(branch_orders) AS share_of_orders
FROM (SELECT *, count(*) OVER (PARTITION BY branch_code) AS branch_orders FROM accepted_orders)
WHERE branch_code IS NOT NULL AND period_minutes IS NULL
GROUP BY ALL
