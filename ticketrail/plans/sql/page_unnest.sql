-- Uses: json_orders
SELECT
    response_id,
    order_index,
    CASE
        WHEN json_type(o) = 'VARCHAR' THEN 'string'
        WHEN json_type(o) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE coalesce(lower(json_type(o)), 'null')
    END AS json_type,
    order_ref
FROM json_orders
WHERE response_id IS NOT NULL
