-- Uses: decoded_responses
WITH good AS (SELECT * FROM decoded_responses WHERE orders IS NOT NULL AND last_page IS NOT NULL),
received AS (
    SELECT run_id, list(DISTINCT page) AS pages, last(last_page ORDER BY page, attempt) AS announced
    FROM good
    GROUP BY run_id
)
SELECT
    run_id,
    requests,
    coalesce(len(pages), 0) AS pages_received,
    CAST(announced AS INTEGER) AS last_page,
    len(range(1, announced + 1)) - len(list_intersect(range(1, announced + 1), pages)) AS missing_pages,
    missing_pages IS NOT DISTINCT FROM 0 AS is_complete
FROM (SELECT run_id, count(*) AS requests FROM api_responses GROUP BY run_id) LEFT JOIN received USING (run_id)
