-- Uses: page_order_timings
SELECT * EXCLUDE (page, order_index) FROM page_order_timings
