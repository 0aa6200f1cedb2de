-- Uses: tickets
WITH centred AS (
    SELECT *, median(hundredths) OVER (PARTITION BY branch_code) AS middle
    FROM (SELECT *, round(period_minutes * 100) AS hundredths FROM tickets)
),
spread AS (
    SELECT *, median(abs(hundredths - middle)) OVER (PARTITION BY branch_code) AS deviation FROM centred
)
SELECT
    order_ref,
    branch_code,
    period_minutes,
    middle / 100 AS median_minutes,
    deviation / 100 AS mad_minutes,
    if(hundredths > middle, 'slow', 'fast') AS side
FROM spread
WHERE deviation > 0 AND abs(hundredths - middle) > 5 * deviation
