-- The marts' checks.
SELECT * EXCLUDE (position, layer, row_count) FROM $check_results WHERE layer = 'marts'
