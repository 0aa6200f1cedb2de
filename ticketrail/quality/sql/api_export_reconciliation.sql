-- Uses: merge_partial_runs, accepted_orders
WITH exported AS (
    SELECT *
    FROM accepted_orders
    WHERE order_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_ref
        ORDER BY
            loaded_at DESC, period_minutes DESC NULLS LAST, exc_vat_price DESC NULLS LAST,
            business_date DESC NULLS LAST
    ) = 1
),
compared AS (
    SELECT
        order_ref,
        CASE
            WHEN e.order_ref IS NULL THEN 'api_only'
            WHEN a.order_ref IS NULL
                THEN CASE WHEN e.business_date IN (SELECT business_date FROM fetch_runs) THEN 'export_only' END
            WHEN a.business_date IS DISTINCT FROM e.business_date
                OR a.exc_vat_price IS DISTINCT FROM e.exc_vat_price
                OR a.period_minutes IS DISTINCT FROM e.period_minutes THEN 'different'
        END AS verdict,
        a.business_date AS api_date,
        a.exc_vat_price AS api_price,
        a.period_minutes AS api_minutes,
        e.business_date AS export_date,
        e.exc_vat_price AS export_price,
        e.period_minutes AS export_minutes
    FROM merge_partial_runs AS a FULL JOIN exported AS e USING (order_ref)
)
SELECT * FROM compared WHERE verdict IS NOT NULL
