SELECT
    o.reference AS order_ref,
    o.branch_key,
    b.reference AS branch_code,
    b.name_localized AS branch_name,
    CASE
        WHEN o.branch_key IS NULL THEN 'no_key'
        WHEN b.branch_key IS NULL THEN 'unknown_key'
        WHEN o.branch IS NULL THEN 'filled'
        WHEN o.branch.reference IS NOT DISTINCT FROM b.reference
            AND o.branch.name_localized IS NOT DISTINCT FROM b.name_localized THEN 'same'
        ELSE 'differs'
    END AS link
FROM pos_orders AS o LEFT JOIN branches AS b ON b.branch_key = o.branch_key
