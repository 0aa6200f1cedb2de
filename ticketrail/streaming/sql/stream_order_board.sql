-- Uses: change_rows
SELECT
    c.reference,
    change_id,
    status,
    b.reference AS branch_code,
    CASE WHEN done_utc IS NOT NULL THEN 'done' WHEN received_utc IS NOT NULL THEN 'cooking' ELSE 'waiting' END
        AS stage,
    period_minutes
FROM change_rows AS c LEFT JOIN branches AS b USING (branch_key)
WHERE is_latest AND change_type <> 'deleted'
