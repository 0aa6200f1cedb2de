-- Every export row, whatever its status, with its text parsed.
SELECT
    *,
    instants[1] AS received_utc,
    instants[2] AS done_utc,
    instants[3] AS created_utc,
    received_utc + INTERVAL 3 HOUR AS kitchen_received,
    done_utc + INTERVAL 3 HOUR AS kitchen_done,
    round(date_diff('second', received_utc, done_utc) / 60, 2) AS period_minutes,
    CAST(period_minutes AS DECIMAL(18, 2)) AS exact_minutes,
    (coalesce(kitchen_received_at, '') <> '' AND received_utc IS NULL)
        OR (coalesce(kitchen_done_at, '') <> '' AND done_utc IS NULL) AS has_unreadable_time
FROM (
    SELECT
        * EXCLUDE (business_date),
        reference AS order_ref,
        branch.reference AS branch_id,
        branch.reference AS branch_code,
        branch.name_localized AS branch_name,
        subtotal_price AS exc_vat_price,
        meta.pos.kitchen_received_at AS kitchen_received_at,
        meta.pos.kitchen_done_at AS kitchen_done_at,
        CAST(loaded_at AS DATE) AS load_date,
        business_date AS business_date_text,
        CASE WHEN regexp_full_match(business_date, '\d{4}-\d\d-\d\d') AND business_date NOT LIKE '0000%'
            THEN try_cast(business_date AS DATE)
        END AS business_date,
        list_transform(
            [meta.pos.kitchen_received_at, meta.pos.kitchen_done_at, created_at],
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                    AND t NOT LIKE '0000%'
                THEN try_strptime(regexp_replace(t, '\s+', ' '), '%Y-%m-%d %H:%M:%S')
            END
        ) AS instants
    FROM pos_orders
)
