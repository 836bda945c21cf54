SELECT * FROM (
    SELECT po_line_id,
           unnest(['po_number', 'ordered_qty', 'po_value_usd', 'wbs_number', 'po_receipt_status']) AS column_name,
           unnest([s.po_number, s.ordered_qty::VARCHAR, s.po_value_usd::VARCHAR, s.wbs_number, s.po_receipt_status]) AS stored_value,
           unnest([b.po_number, b.ordered_qty::VARCHAR, b.po_value_usd::VARCHAR, b.wbs_number, b.po_receipt_status]) AS new_value
    FROM stored_lines s JOIN $kept_lines b USING (po_line_id)
)
WHERE stored_value IS DISTINCT FROM new_value
