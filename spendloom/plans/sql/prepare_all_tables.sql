SELECT 'po_line_items' AS table_name, count(*) AS row_count, coalesce(sum(po_value_usd), 0) AS control_total FROM $kept_lines
UNION ALL SELECT 'po_transactions', count(*), coalesce(sum(cost_impact_amount), 0) FROM $build_po_transactions
UNION ALL SELECT 'grir_exposures', count(*), coalesce(sum(grir_value), 0) FROM $build_grir_exposures
UNION ALL SELECT 'wbs_details', count(*), NULL FROM $build_wbs_details
UNION ALL SELECT 'reservations', count(*), coalesce(sum(open_reservation_value), 0) FROM $build_reservations
