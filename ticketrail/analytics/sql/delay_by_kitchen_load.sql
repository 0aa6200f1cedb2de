-- Uses: kitchen_load_at_receipt
SELECT
    branch_code,
    CAST(if(open_orders = 0, 0, pow(2, floor(log2(open_orders + 0.5)))) AS BIGINT) AS load_band,
    count(*) AS timed_orders,
    count(*) FILTER (period_minutes > 15) AS delayed_orders,
    delayed_orders / timed_orders AS delay_rate,
    avg(period_minutes) AS mean_minutes
FROM kitchen_load_at_receipt
GROUP BY branch_code, load_band
