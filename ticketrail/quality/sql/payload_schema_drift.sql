-- Uses: decoded_responses
WITH RECURSIVE objects AS MATERIALIZED (
    SELECT *
    FROM (SELECT business_date, unnest(orders) AS node FROM decoded_responses JOIN fetch_runs USING (run_id))
    WHERE json_type(node) = 'OBJECT'
),
members AS (
    SELECT business_date, CAST(NULL AS VARCHAR) AS json_path, node FROM objects
    UNION ALL
    SELECT business_date, concat_ws('.', json_path, entry.key), entry.value
    FROM (
        SELECT *, unnest(map_entries(try_cast(node AS MAP(VARCHAR, JSON)))) AS entry
        FROM members
        WHERE json_type(node) = 'OBJECT'
    )
),
counts AS (
    SELECT
        business_date,
        json_path,
        CASE
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null')
        END AS json_type,
        count(*) AS occurrences
    FROM members
    WHERE json_path IS NOT NULL
    GROUP BY ALL
)
SELECT
    counts.*,
    occurrences / orders AS share_of_orders,
    min(business_date) OVER (PARTITION BY json_path, json_type) AS first_date
FROM counts JOIN (SELECT business_date, count(*) AS orders FROM objects GROUP BY ALL) USING (business_date)
