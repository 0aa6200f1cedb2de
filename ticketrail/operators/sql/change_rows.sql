-- The change feed without redeliveries, with its text parsed.
SELECT
    *,
    instants[1] AS received_utc,
    instants[2] AS done_utc,
    round(date_diff('second', received_utc, done_utc) / 60, 2) AS period_minutes,
    (coalesce(kitchen_received_at, '') <> '' AND received_utc IS NULL)
        OR (coalesce(kitchen_done_at, '') <> '' AND done_utc IS NULL) AS has_unreadable_time,
    row_number() OVER (PARTITION BY reference ORDER BY changed_at DESC, change_id DESC) = 1 AS is_latest
FROM (
    SELECT DISTINCT
        *,
        meta.pos.kitchen_received_at AS kitchen_received_at,
        meta.pos.kitchen_done_at AS kitchen_done_at,
        CASE WHEN regexp_full_match(business_date, '\d{4}-\d\d-\d\d') AND business_date NOT LIKE '0000%'
            THEN try_cast(business_date AS DATE)
        END AS order_date,
        list_transform(
            [meta.pos.kitchen_received_at, meta.pos.kitchen_done_at],
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                    AND t NOT LIKE '0000%'
                THEN try_strptime(regexp_replace(t, '\s+', ' '), '%Y-%m-%d %H:%M:%S')
            END
        ) AS instants
    FROM order_changes
)
