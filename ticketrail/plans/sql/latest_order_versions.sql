WITH raw AS (
    SELECT reference, status, business_date, subtotal_price, branch_key, unnest(meta.pos), loaded_at
    FROM pos_orders
    WHERE reference IS NOT NULL
),
counts AS (
    SELECT reference, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw)
    GROUP BY reference
)
SELECT raw.*, count(*) OVER (PARTITION BY reference) AS copies, versions
FROM raw JOIN counts USING (reference)
QUALIFY row_number() OVER (
    PARTITION BY reference
    ORDER BY
        loaded_at DESC, status DESC NULLS LAST, kitchen_done_at DESC NULLS LAST,
        kitchen_received_at DESC NULLS LAST, business_date DESC NULLS LAST, subtotal_price DESC NULLS LAST,
        branch_key DESC NULLS LAST
) = 1
