SELECT
    c.*,
    min(loaded_at) AS first_loaded_at,
    date_sub('second', changed_at, min(loaded_at)) AS lag_seconds
FROM (SELECT DISTINCT change_id, reference, changed_at FROM order_changes WHERE status = 4) AS c
LEFT JOIN pos_orders AS o
    ON o.reference = c.reference AND loaded_at BETWEEN changed_at AND changed_at + INTERVAL 60 MINUTE
GROUP BY change_id, c.reference, changed_at
