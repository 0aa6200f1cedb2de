-- Accepted orders with a duration and a branch code.
-- Uses: accepted_orders
SELECT * FROM accepted_orders WHERE period_minutes IS NOT NULL AND branch_code IS NOT NULL
