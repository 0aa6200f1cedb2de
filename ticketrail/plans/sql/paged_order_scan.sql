-- Uses: visited_pages
SELECT
    run_id,
    page,
    outcome,
    CASE WHEN is_answer THEN attempt END AS attempt,
    CASE WHEN is_answer THEN status_code END AS status_code,
    CASE WHEN outcome = 'kept' THEN try_cast(last_page AS INTEGER) END AS last_page,
    CASE WHEN outcome = 'kept' THEN orders_seen END AS orders_seen
FROM visited_pages
WHERE attempts = 3
