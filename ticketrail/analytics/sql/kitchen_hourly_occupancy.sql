-- Uses: open_span_hours
WITH clipped AS (
    SELECT
        *,
        greatest(kitchen_received, hour_start) AS since,
        least(kitchen_done, hour_start + INTERVAL 1 HOUR) AS till
    FROM open_span_hours
),
levels AS (
    SELECT branch_code, hour_start, count(*) AS tickets_open
    FROM (SELECT DISTINCT branch_code, hour_start, since AS moment FROM clipped)
    JOIN clipped USING (branch_code, hour_start)
    WHERE since <= moment AND moment < till
    GROUP BY branch_code, hour_start, moment
),
peaks AS (SELECT branch_code, hour_start, max(tickets_open) AS peak_open FROM levels GROUP BY ALL)
SELECT
    branch_code,
    hour_start,
    count(*) FILTER (kitchen_received >= hour_start) AS received_orders,
    CAST(sum(date_diff('second', since, till)) AS BIGINT) AS open_seconds,
    peak_open
FROM clipped JOIN peaks USING (branch_code, hour_start)
GROUP BY ALL
