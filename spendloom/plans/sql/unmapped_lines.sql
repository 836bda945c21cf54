-- The enriched lines that have no mapping yet.
SELECT * FROM $enrich_po_lines
WHERE po_line_id NOT IN (SELECT po_line_id FROM stored_lines JOIN po_mappings USING (po_line_item_id))
