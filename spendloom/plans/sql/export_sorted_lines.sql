SELECT row_number() OVER (ORDER BY po_line_id) AS export_position, po_line_id, po_number, line_item_number, po_value_usd
FROM $kept_lines
