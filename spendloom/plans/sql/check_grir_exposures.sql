WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (po_line_id IS NULL OR grir_qty IS NULL OR days_open IS NULL OR snapshot_date IS NULL) AS required_filled,
           count(*) - count(grir_value) AS grir_value_filled,
           count(*) FILTER (grir_qty < 0) AS grir_qty_non_negative,
           count(*) FILTER (grir_value < 0) AS grir_value_non_negative,
           count(*) FILTER (days_open < 0) AS days_open_non_negative,
           count(*) FILTER (time_bucket NOT IN ('<1 month', '1-3 months', '3-6 months', '6-12 months', '>1 year')) AS bucket_valid
    FROM $build_grir_exposures
)
SELECT rule_name, 'error' AS severity, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failing_rows)
