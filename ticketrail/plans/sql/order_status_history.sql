-- Uses: change_rows
WITH states AS (
    SELECT *, if(change_type = 'deleted', 'deleted', coalesce(CAST(status AS VARCHAR), 'unknown')) AS order_state
    FROM change_rows
),
steps AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY reference ORDER BY changed_at, change_id) AS step,
        row_number() OVER (PARTITION BY reference, order_state ORDER BY changed_at, change_id) AS step_in_state
    FROM states
)
SELECT
    reference,
    CAST(row_number() OVER in_turn AS INTEGER) AS spell_no,
    order_state,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER in_turn AS valid_to,
    date_sub('second', valid_from, valid_to) AS spell_seconds,
    count(*) AS change_count
FROM steps
GROUP BY reference, order_state, step - step_in_state
WINDOW in_turn AS (PARTITION BY reference ORDER BY min(step))
