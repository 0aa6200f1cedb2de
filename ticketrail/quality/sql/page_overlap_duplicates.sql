-- Uses: page_order_timings
SELECT
    run_id, order_ref, count(*) AS copies, count(DISTINCT page) AS distinct_pages, min(page) AS first_page,
    max(page) AS last_page
FROM page_order_timings
WHERE order_ref IS NOT NULL
GROUP BY ALL
HAVING copies > 1
