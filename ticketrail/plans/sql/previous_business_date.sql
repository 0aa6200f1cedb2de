SELECT
    CAST(loaded_at AS DATE) AS load_date,
    strftime(CAST(loaded_at AS DATE) - 1, '%Y-%m-%d') AS report_date,
    count(*) FILTER (business_date = strftime(CAST(loaded_at AS DATE) - 1, '%Y-%m-%d')) AS landed_rows
FROM pos_orders
GROUP BY ALL
