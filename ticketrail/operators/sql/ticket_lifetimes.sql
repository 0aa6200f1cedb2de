-- Per order in the change feed: its earliest kitchen times and its last change.
-- Uses: change_rows
SELECT reference, min(received_utc) AS received_utc, min(done_utc) AS done_utc, max(changed_at) AS changed_at
FROM change_rows
GROUP BY reference
