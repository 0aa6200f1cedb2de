-- Uses: branch_days
WITH splits AS (
    SELECT
        branch_code,
        business_date AS split_date,
        sum(timed_orders) OVER earlier AS n1,
        sum(delayed_orders) OVER earlier AS d1,
        sum(timed_orders) OVER later AS n2,
        sum(delayed_orders) OVER later AS d2
    FROM branch_days
    WINDOW
        earlier AS (
            PARTITION BY branch_code ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        later AS (PARTITION BY branch_code ORDER BY business_date DESC)
    QUALIFY count(*) OVER earlier >= 7 AND count(*) OVER later >= 7
)
SELECT
    branch_code,
    split_date,
    CAST(n1 AS BIGINT) AS before_orders,
    d1 / n1 AS before_rate,
    CAST(n2 AS BIGINT) AS after_orders,
    d2 / n2 AS after_rate
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY branch_code ORDER BY (d1 * n2 - d2 * n1) * (d1 * n2 - d2 * n1) / (n1 * n2) DESC, split_date
) = 1
