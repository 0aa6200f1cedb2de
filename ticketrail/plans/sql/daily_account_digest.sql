-- Uses: accepted_orders
WITH days AS (
    SELECT
        account_id,
        business_date,
        count(*) AS total_orders,
        count(period_minutes) AS valid_orders,
        count(*) FILTER (period_minutes > 15) AS delayed_orders,
        round_even(delayed_orders / valid_orders * 100 * 100, 0) / 100 AS pct_delayed,
        round_even(sum(round(period_minutes * 100)) / valid_orders, 0) / 100 AS average_duration_orders
    FROM accepted_orders
    WHERE business_date IS NOT NULL
    GROUP BY account_id, business_date
    HAVING valid_orders > 0
),
worst AS (
    SELECT account_id, business_date, branch_code AS worst_branch
    FROM accepted_orders
    WHERE period_minutes > 15 AND branch_code IS NOT NULL
    GROUP BY account_id, business_date, branch_code
    QUALIFY row_number() OVER (PARTITION BY account_id, business_date ORDER BY count(*) DESC, branch_code) = 1
)
SELECT days.*, worst_branch, earlier.pct_delayed AS pct_delayed_week_before
FROM days
LEFT JOIN worst USING (account_id, business_date)
LEFT JOIN days AS earlier
    ON earlier.account_id = days.account_id AND earlier.business_date = days.business_date - 7
