-- Uses: ticket_lifetimes
SELECT
    reference,
    if(done_utc IS NULL, 'still_open', 'done_late') AS alert,
    received_utc + INTERVAL 900 SECOND AS due_at,
    done_utc AS done_at
FROM ticket_lifetimes
WHERE coalesce(done_utc, (SELECT max(changed_at) FROM order_changes)) > due_at
