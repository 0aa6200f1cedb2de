-- Tickets that lasted more than nothing and at most a day.
-- Uses: tickets
SELECT order_ref, branch_code, kitchen_received, kitchen_done, period_minutes
FROM tickets
WHERE period_minutes > 0 AND period_minutes <= 1440
