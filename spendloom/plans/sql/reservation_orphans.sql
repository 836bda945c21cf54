WITH named AS (FROM $build_reservations)
SELECT 'wbs' AS reference_kind, wbs_number AS missing_key, count(*) AS reservation_rows
FROM named ANTI JOIN $build_wbs_details USING (wbs_number) WHERE wbs_number IS NOT NULL GROUP BY wbs_number
UNION ALL
SELECT 'po_line', po_line_id, count(*)
FROM named ANTI JOIN stored_lines USING (po_line_id) WHERE po_line_id IS NOT NULL GROUP BY po_line_id
