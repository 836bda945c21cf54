WITH counts(table_name, guard, observed, baseline) AS (
    SELECT 'po_line_items', 'min_rows', count(*), 1000 FROM $kept_lines
    UNION ALL SELECT 'po_transactions', 'min_rows', count(*), 1000 FROM $build_po_transactions
    UNION ALL SELECT 'grir_exposures', 'min_rows', count(*), 1 FROM $build_grir_exposures
    UNION ALL SELECT 'wbs_details', 'min_rows', count(*), 100 FROM $build_wbs_details
    UNION ALL SELECT 'reservations', 'min_rows', count(*), 100 FROM $build_reservations
    UNION ALL SELECT 'po_line_items', 'deactivation', count(*) FILTER (po_line_id NOT IN (SELECT po_line_id FROM $kept_lines)), count(*)
              FROM stored_lines WHERE is_active
    UNION ALL SELECT 'po_transactions', 'shrink', count(*) FILTER (load_number = 2), count(*) FILTER (load_number = 1)
              FROM $transaction_loads
)
SELECT *, CASE guard WHEN 'min_rows' THEN observed >= baseline
                     WHEN 'deactivation' THEN observed * 20 <= baseline
                     ELSE observed * 2 >= baseline END AS passed
FROM counts
