WITH batch AS (SELECT *, true AS listed, sha256('po_line_items{"po_line_id":"' || po_line_id || '"}') AS h FROM $build_po_line_items)
SELECT po_line_id,
       coalesce(po_line_item_id, h[1:8] || '-' || h[9:12] || '-8' || h[13:15] || '-a' || h[16:18] || '-' || h[19:30]) AS po_line_item_id,
       if(listed, b.po_number, s.po_number) AS po_number,
       if(listed, coalesce(b.ordered_qty, 0), s.ordered_qty) AS ordered_qty,
       if(listed, coalesce(b.po_value_usd, 0), s.po_value_usd) AS po_value_usd,
       if(listed, b.wbs_number, s.wbs_number) AS wbs_number,
       if(listed, b.po_receipt_status, s.po_receipt_status) AS po_receipt_status,
       open_po_value, po_lifecycle_status, asset_code, listed IS NOT NULL AS is_active,
       if(s.po_line_item_id IS NULL, TIMESTAMPTZ '2026-03-02 06:00:00+00', created_at) AS created_at,
       if(listed OR s.is_active, TIMESTAMPTZ '2026-03-02 06:00:00+00', updated_at) AS updated_at
FROM stored_lines s FULL JOIN batch b USING (po_line_id)
