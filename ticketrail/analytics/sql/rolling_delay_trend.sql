-- Uses: branch_days
WITH spans AS (
    SELECT d.business_date, d.business_date - past.business_date AS days_ago, past.* EXCLUDE (business_date)
    FROM branch_days AS d JOIN branch_days AS past USING (branch_code)
    WHERE days_ago BETWEEN 0 AND 13
)
SELECT
    branch_code,
    business_date,
    CAST(sum(timed_orders) FILTER (days_ago < 7) AS BIGINT) AS timed_7d,
    CAST(sum(delayed_orders) FILTER (days_ago < 7) AS BIGINT) AS delayed_7d,
    delayed_7d / timed_7d AS rate_7d,
    CAST(sum(total_minutes) FILTER (days_ago < 7) AS DOUBLE) / timed_7d AS mean_minutes_7d,
    sum(delayed_orders) FILTER (days_ago >= 7) / sum(timed_orders) FILTER (days_ago >= 7) AS previous_rate_7d
FROM spans
GROUP BY branch_code, business_date
