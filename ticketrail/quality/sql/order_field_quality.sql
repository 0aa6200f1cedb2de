-- Uses: export_rows
WITH checks AS (
    SELECT
        load_date,
        unnest(map_entries(MAP {
            'null_reference': order_ref IS NULL,
            'null_branch': branch IS NULL,
            'null_branch_label': branch IS NOT NULL AND (branch_id IS NULL OR branch_name IS NULL),
            'unknown_branch': o.branch_key IS NOT NULL AND b.branch_key IS NULL,
            'bad_date': business_date IS NULL,
            'bad_price': subtotal_price IS NULL OR NOT isfinite(subtotal_price) OR subtotal_price < 0,
            'missing_time': coalesce(kitchen_received_at, '') = '' OR coalesce(kitchen_done_at, '') = '',
            'unreadable_time': has_unreadable_time,
            'negative_duration': done_utc < received_utc
        })) AS entry
    FROM export_rows AS o LEFT JOIN branches AS b ON b.branch_key = o.branch_key
)
SELECT
    load_date,
    entry.key AS rule_name,
    count(*) FILTER (entry.value) AS failing_rows,
    count(*) AS total_rows,
    failing_rows / total_rows AS failing_share
FROM checks
GROUP BY load_date, rule_name
