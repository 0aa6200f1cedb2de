-- Uses: json_line_outcomes
SELECT file_name, outcome, order_ref, branch_id, business_date, period_minutes
FROM json_line_outcomes
WHERE outcome IN ('valid', 'invalid')
UNION ALL BY NAME
SELECT file_name, outcome
FROM json_line_outcomes
WHERE outcome NOT IN ('valid', 'invalid')
