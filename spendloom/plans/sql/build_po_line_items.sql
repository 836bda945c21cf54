SELECT po_line_id, po_number, po_creation_date, plant_code, location, sub_business_line, pr_number, pr_line, requester,
       vendor_id, vendor_name, vendor_category, ultimate_vendor_name, line_item_number, part_number, description,
       ordered_qty, order_unit, po_value_usd, account_assignment_category, nis_line, wbs_number, expected_delivery_date,
       po_approval_status, po_receipt_status, po_gts_status, balances.* EXCLUDE (po_line_id), flags.* EXCLUDE (po_line_id)
FROM $clean_po_lines
JOIN $enrich_po_lines USING (po_line_id)
JOIN $line_open_balances balances USING (po_line_id)
JOIN $line_status_flags flags USING (po_line_id)
