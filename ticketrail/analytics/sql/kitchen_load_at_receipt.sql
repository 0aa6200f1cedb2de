-- Uses: open_spans, open_span_hours
WITH met AS (
    SELECT a.branch_code, a.kitchen_received, count(*) AS tickets_open, min(earlier.kitchen_received) AS oldest
    FROM (SELECT DISTINCT branch_code, kitchen_received FROM open_spans) AS a
    JOIN open_span_hours AS earlier
        ON earlier.branch_code = a.branch_code
        AND earlier.hour_start = date_trunc('hour', a.kitchen_received)
        AND earlier.kitchen_received < a.kitchen_received
        AND earlier.kitchen_done > a.kitchen_received
    GROUP BY ALL
)
SELECT
    order_ref,
    branch_code,
    kitchen_received,
    period_minutes,
    coalesce(tickets_open, 0) AS open_orders,
    date_diff('second', oldest, kitchen_received) AS oldest_open_seconds
FROM open_spans LEFT JOIN met USING (branch_code, kitchen_received)
