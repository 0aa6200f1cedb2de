-- Uses: tickets
WITH takings AS (
    SELECT
        branch_code,
        sum(subtotal_price) AS revenue,
        coalesce(sum(subtotal_price) FILTER (period_minutes > 15), 0) AS delayed_revenue
    FROM tickets
    WHERE isfinite(subtotal_price) AND subtotal_price > 0
    GROUP BY branch_code
)
SELECT
    *,
    delayed_revenue / revenue AS delayed_share,
    row_number() OVER worst_first AS place,
    sum(delayed_revenue) OVER worst_first / nullif(sum(delayed_revenue) OVER (), 0) AS cumulative_share
FROM takings
WINDOW worst_first AS (ORDER BY round(delayed_revenue, 2) DESC, branch_code)
