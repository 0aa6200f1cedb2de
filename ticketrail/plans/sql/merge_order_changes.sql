-- Uses: latest_order_versions, change_rows
WITH winning AS (
    SELECT change_rows.*
    FROM change_rows LEFT JOIN latest_order_versions USING (reference)
    WHERE is_latest AND (loaded_at IS NULL OR changed_at > loaded_at)
)
SELECT * EXCLUDE (loaded_at, copies, versions), 'export' AS origin
FROM latest_order_versions ANTI JOIN winning USING (reference)
UNION ALL
SELECT
    reference, status, business_date, subtotal_price, branch_key, kitchen_received_at, kitchen_done_at,
    'change'
FROM winning
WHERE change_type <> 'deleted'
