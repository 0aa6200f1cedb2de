-- Every element of a response and every written line of a file, judged and timed.
-- Uses: decoded_responses
WITH documents AS MATERIALIZED (
    SELECT
        response_id,
        CAST(generate_subscripts(orders, 1) - 1 AS INTEGER) AS order_index,
        NULL AS file_name,
        CAST(unnest(orders) AS VARCHAR) AS o
    FROM decoded_responses
    UNION ALL
    SELECT NULL, NULL, file_name, CASE WHEN json_valid(line_text) THEN line_text END
    FROM order_json_lines
    WHERE trim(line_text, ' ') <> ''
),
kitchen AS (
    SELECT
        *,
        list_transform(
            [o ->> '$.meta.pos.kitchen_received_at', o ->> '$.meta.pos.kitchen_done_at'],
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                    AND t NOT LIKE '0000%'
                THEN try_strptime(regexp_replace(t, '\s+', ' '), '%Y-%m-%d %H:%M:%S')
            END
        ) AS instants,
        list_transform(
            json_extract(o, ['$.meta.pos.kitchen_received_at', '$.meta.pos.kitchen_done_at']),
            lambda t: coalesce(CAST(t AS VARCHAR), 'null') IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
        ) AS is_blank
    FROM documents
)
SELECT
    *,
    CASE
        WHEN json_type(o) IS DISTINCT FROM 'OBJECT' THEN 'bad_structure'
        WHEN NOT json_exists(o, '$.branch') THEN 'missing_key'
        WHEN json_type(o, '$.branch') <> 'OBJECT' THEN 'bad_structure'
        WHEN NOT list_has_all(json_keys(o, '$.branch'), ['reference', 'name_localized'])
            OR NOT list_has_all(json_keys(o), ['reference', 'subtotal_price', 'business_date'])
            THEN 'missing_key'
        WHEN json_type(o, '$.meta') <> 'OBJECT' OR json_type(o, '$.meta.pos') <> 'OBJECT' THEN 'bad_structure'
        WHEN (instants[1] IS NULL AND NOT is_blank[1]) OR (instants[2] IS NULL AND NOT is_blank[2])
            THEN 'bad_timestamp'
    END AS reject_reason,
    CASE WHEN json_type(o, '$.reference') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(o ->> '$.reference' AS BIGINT)
    END AS order_ref,
    CASE WHEN json_type(o, '$.branch.reference') = 'VARCHAR' THEN o ->> '$.branch.reference' END AS branch_id,
    CASE WHEN json_type(o, '$.branch.name_localized') = 'VARCHAR'
        THEN o ->> '$.branch.name_localized'
    END AS branch_name,
    CASE WHEN json_type(o, '$.subtotal_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(o ->> '$.subtotal_price' AS DOUBLE)
    END AS exc_vat_price,
    CASE WHEN regexp_full_match(o ->> '$.business_date', '\d{4}-\d\d-\d\d')
        AND (o ->> '$.business_date') NOT LIKE '0000%'
        THEN try_cast(o ->> '$.business_date' AS DATE)
    END AS business_date,
    instants[1] + INTERVAL 3 HOUR AS kitchen_received,
    instants[2] + INTERVAL 3 HOUR AS kitchen_done,
    round(date_diff('second', instants[1], instants[2]) / 60, 2) AS period_minutes
FROM kitchen
