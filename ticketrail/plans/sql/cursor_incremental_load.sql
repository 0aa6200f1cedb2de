-- Uses: accepted_orders
WITH batches AS (
    SELECT load_date, account_id, business_date, max(order_ref) AS highest
    FROM accepted_orders
    GROUP BY ALL
),
cursors AS (
    SELECT b.load_date, b.account_id, b.business_date, greatest(max(earlier.highest), 0) AS cursor_before
    FROM batches AS b
    LEFT JOIN batches AS earlier
        ON earlier.account_id = b.account_id
        AND earlier.business_date = b.business_date
        AND earlier.load_date < b.load_date
    GROUP BY ALL
)
SELECT
    load_date,
    account_id,
    business_date,
    cursor_before,
    count(*) FILTER (order_ref > cursor_before) AS appended_orders,
    count(*) FILTER (order_ref IS NULL OR order_ref <= cursor_before) AS passed_orders,
    greatest(max(order_ref), cursor_before) AS cursor_after
FROM accepted_orders JOIN cursors USING (load_date, account_id, business_date)
GROUP BY load_date, account_id, business_date, cursor_before
