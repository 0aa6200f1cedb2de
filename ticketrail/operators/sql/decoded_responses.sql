-- Responses with the order list and page numbers of each well-formed 200 body.
SELECT
    * EXCLUDE (body, document),
    CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]') END AS orders,
    CASE WHEN json_type(document, '$.meta.current_page') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.meta.current_page' AS BIGINT)
    END AS current_page,
    CASE WHEN json_type(document, '$.meta.last_page') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(document ->> '$.meta.last_page' AS BIGINT)
    END AS last_page
FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document FROM api_responses)
