-- Uses: tickets
SELECT
    branch_code,
    business_date,
    CAST(row_number() OVER (
        PARTITION BY branch_code, business_date
        ORDER BY period_minutes DESC, order_ref NULLS LAST, kitchen_received
    ) AS INTEGER) AS place,
    order_ref,
    kitchen_received,
    period_minutes
FROM tickets
WHERE business_date IS NOT NULL
QUALIFY place <= 3
