-- Uses: accepted_orders
SELECT
    business_date,
    rank() OVER (
        PARTITION BY business_date ORDER BY created_utc DESC NULLS LAST, order_ref DESC NULLS LAST
    ) AS list_position,
    order_ref,
    created_utc AS created_at,
    branch_id,
    period_minutes
FROM accepted_orders
WHERE business_date IS NOT NULL
