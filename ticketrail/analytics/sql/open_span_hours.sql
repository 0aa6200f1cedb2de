-- Each open span once for every clock hour that it overlaps.
-- Uses: open_spans
SELECT *, unnest(range(date_trunc('hour', kitchen_received), kitchen_done, INTERVAL 1 HOUR)) AS hour_start
FROM open_spans
