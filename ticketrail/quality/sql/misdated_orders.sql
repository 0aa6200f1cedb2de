-- Uses: accepted_orders
SELECT
    order_ref,
    account_id,
    branch_id,
    business_date_text,
    CAST(coalesce(created_utc, received_utc) + INTERVAL 3 HOUR AS DATE) AS opened_on,
    CASE
        WHEN business_date IS NULL THEN 'unreadable'
        WHEN business_date < opened_on - 1 THEN 'too_early'
        WHEN business_date > opened_on THEN 'too_late'
    END AS problem
FROM accepted_orders
WHERE problem IS NOT NULL
