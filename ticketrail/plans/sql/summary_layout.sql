-- Uses: branch_report_full
SELECT * RENAME (pct_delayed AS "% of delayed orders") FROM branch_report_full
