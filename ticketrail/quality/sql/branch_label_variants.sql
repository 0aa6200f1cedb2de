-- Uses: branch_total_count
SELECT
    branch_code,
    branch_name,
    total_orders AS orders,
    first_value(branch_code) OVER alike AS usual_code,
    first_value(branch_name) OVER alike AS usual_name,
    first_value(total_orders) OVER alike AS usual_orders
FROM branch_total_count
WINDOW alike AS (
    PARTITION BY lower(nfc_normalize(trim(branch_code, ' '))), lower(nfc_normalize(trim(branch_name, ' ')))
    ORDER BY total_orders DESC, branch_code, branch_name
)
QUALIFY row_number() OVER alike > 1
