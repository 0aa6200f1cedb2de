-- Every written line of the JSON files with its outcome.
-- Uses: json_orders
SELECT
    *,
    CASE
        WHEN json_type(o) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN coalesce(CAST(json_extract(o, '$.status') AS VARCHAR), '') NOT IN ('4', '4.0') THEN 'other_status'
        WHEN reject_reason IS NOT NULL THEN reject_reason
        WHEN period_minutes IS NULL THEN 'invalid'
        ELSE 'valid'
    END AS outcome
FROM json_orders
WHERE file_name IS NOT NULL
