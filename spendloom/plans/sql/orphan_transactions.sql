SELECT po_line_id, if(po_line_id IN (SELECT po_line_id FROM stored_lines), 'inactive', 'unknown') AS reason,
       count(*) AS skipped_rows, coalesce(sum(cost_impact_amount), 0) AS skipped_amount
FROM $build_po_transactions
WHERE po_line_id NOT IN (SELECT po_line_id FROM stored_lines WHERE is_active)
GROUP BY po_line_id
