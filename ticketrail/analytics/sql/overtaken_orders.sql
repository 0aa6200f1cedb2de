-- Uses: tickets
WITH passed AS (
    SELECT slow.*, count(*) AS overtakers
    FROM (SELECT DISTINCT branch_code, kitchen_received, kitchen_done FROM tickets WHERE period_minutes > 15) AS slow
    JOIN tickets AS fast
        ON fast.branch_code = slow.branch_code
        AND fast.kitchen_received > slow.kitchen_received
        AND fast.kitchen_done < slow.kitchen_done
    WHERE fast.period_minutes > 0
    GROUP BY ALL
)
SELECT order_ref, branch_code, kitchen_received, period_minutes, coalesce(overtakers, 0) AS overtaken_by
FROM tickets LEFT JOIN passed USING (branch_code, kitchen_received, kitchen_done)
WHERE period_minutes > 15
