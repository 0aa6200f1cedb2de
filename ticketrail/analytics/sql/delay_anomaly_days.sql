-- Uses: branch_days
WITH baselines AS (
    SELECT
        d.* EXCLUDE (total_minutes),
        CAST(sum(past.timed_orders) AS BIGINT) AS baseline_orders,
        (sum(past.delayed_orders) + 1) / (sum(past.timed_orders) + 2) AS baseline_rate
    FROM branch_days AS d JOIN branch_days AS past USING (branch_code)
    WHERE d.business_date - past.business_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT
    *,
    (delayed_orders - timed_orders * baseline_rate) / sqrt(timed_orders * baseline_rate * (1 - baseline_rate))
        AS z_score
FROM baselines
WHERE timed_orders >= 5 AND baseline_orders >= 30 AND z_score > 3.09
