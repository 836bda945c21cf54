SELECT mapping_id, mapped_amount, mapping_source, requires_confirmation, confirmed_at, m.created_at AS mapping_created_at,
       b.cost_breakdown_id, cost_line, coalesce(b.spend_type, m.spend_type) AS spend_type, spend_sub_category, budget_cost,
       coalesce(b.project_id, m.project_id) AS project_id, project_name, s.po_line_item_id, s.po_line_id,
       coalesce(l.po_number, s.po_number) AS po_number, vendor_name,
       if(l.po_line_id IS NULL, s.po_value_usd, coalesce(l.po_value_usd, 0)) AS po_value_usd,
       open_po_value, cost_impact_value, cost_impact_pct, expected_delivery_date,
       if(l.po_line_id IS NULL, s.po_receipt_status, l.po_receipt_status) AS po_receipt_status, location, nis_line,
       if(s.po_line_id IS NULL, NULL, l.po_line_id IS NOT NULL) AS is_active, s.created_at AS po_created_at
FROM po_mappings m
LEFT JOIN cost_breakdown b ON b.cost_breakdown_id = m.cost_breakdown_id
LEFT JOIN projects p ON p.project_id = coalesce(b.project_id, m.project_id)
LEFT JOIN stored_lines s ON s.po_line_item_id = m.po_line_item_id
LEFT JOIN $clean_po_lines l ON l.po_line_id = s.po_line_id
LEFT JOIN $line_open_balances o ON o.po_line_id = s.po_line_id
