-- Closed export rows with a branch and no unreadable kitchen time.
-- Uses: export_rows
SELECT * FROM export_rows WHERE status = 4 AND branch IS NOT NULL AND NOT has_unreadable_time
