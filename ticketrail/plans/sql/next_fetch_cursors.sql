-- Uses: paged_order_scan, page_order_timings
SELECT
    account_id,
    fetch_runs.business_date,
    greatest(max(order_ref) FILTER (run_id NOT IN (SELECT run_id FROM paged_order_scan WHERE outcome <> 'kept')), 0)
        AS reference_after
FROM fetch_runs LEFT JOIN page_order_timings USING (run_id)
GROUP BY account_id, fetch_runs.business_date
