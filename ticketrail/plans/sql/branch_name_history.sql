-- Uses: export_rows
WITH daily AS (
    SELECT branch_code, business_date, branch_name
    FROM export_rows
    WHERE branch_code IS NOT NULL AND business_date IS NOT NULL AND branch_name IS NOT NULL
    GROUP BY branch_code, business_date, branch_name
    QUALIFY row_number() OVER (PARTITION BY branch_code, business_date ORDER BY count(*) DESC, branch_name) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY branch_code ORDER BY business_date)
            - row_number() OVER (PARTITION BY branch_code, branch_name ORDER BY business_date) AS island
    FROM daily
)
SELECT
    branch_code,
    CAST(row_number() OVER in_turn AS INTEGER) AS version_no,
    branch_name,
    min(business_date) AS valid_from,
    lead(min(business_date)) OVER in_turn AS valid_to,
    count(*) AS observed_days
FROM islands
GROUP BY branch_code, branch_name, island
WINDOW in_turn AS (PARTITION BY branch_code ORDER BY min(business_date))
