WITH neighbours AS (
    SELECT account_id, reference, lead(reference) OVER (PARTITION BY account_id ORDER BY reference) AS successor
    FROM pos_orders
    WHERE reference IS NOT NULL
)
SELECT
    account_id, reference + 1 AS gap_start, successor - 1 AS gap_end, successor - reference - 1 AS missing_orders
FROM neighbours
WHERE successor - 1 > reference
