SELECT row_number() OVER (ORDER BY po_creation_date DESC, po_line_id) AS list_position, po_line_id, po_creation_date, vendor_name,
       po_value_usd, wbs_number, wbs_name, project_number,
       po_line_id IN (SELECT po_line_id FROM stored_lines JOIN po_mappings USING (po_line_item_id)) AS is_mapped
FROM $clean_po_lines LEFT JOIN $build_wbs_details USING (wbs_number)
WHERE po_creation_date BETWEEN DATE '2025-03-02' AND DATE '2026-03-02' AND NOT starts_with(coalesce(wbs_number, ''), 'C.')
