-- Uses: accepted_orders, backfill_reports
WITH in_time AS (
    SELECT *
    FROM accepted_orders
    WHERE loaded_at <= business_date + INTERVAL 27 HOUR
    QUALIFY count(period_minutes) OVER (PARTITION BY business_date) > 0
),
first_reports AS (
    SELECT
        business_date,
        branch_code,
        branch_name,
        count(*) AS total,
        count(*) FILTER (period_minutes > 15) AS delayed,
        round_even(sum(round(period_minutes * 100)) / count(period_minutes), 0) / 100 AS first_average
    FROM in_time
    GROUP BY ALL
)
SELECT
    business_date, branch_code, branch_name, coalesce(total, 0) AS first_total,
    coalesce(delayed, 0) AS first_delayed, first_average, total_orders, delayed_orders,
    average_duration_orders
FROM backfill_reports LEFT JOIN first_reports USING (business_date, branch_code, branch_name)
WHERE total_orders <> first_total
