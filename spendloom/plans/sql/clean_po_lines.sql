SELECT po_line_id, po_number, line_item_number, po_creation_date, plant_code, plant.lookup_value AS location,
       sub_business_line, vendor_id, coalesce(vendor.lookup_value, vendor_name) AS vendor_name, vendor_category,
       coalesce(owner.lookup_value, ultimate_vendor_name) AS ultimate_vendor_name, part_number, description,
       ordered_qty, order_unit, po_value_usd, account_assignment_category, nis_line, wbs_number,
       expected_delivery_date, po_approval_status, po_receipt_status, po_gts_status
FROM $kept_lines
LEFT JOIN code_lookups plant ON plant.lookup_kind = 'plant' AND plant.lookup_key = plant_code
LEFT JOIN code_lookups vendor ON vendor.lookup_kind = 'vendor' AND vendor.lookup_key = vendor_id
LEFT JOIN code_lookups owner ON owner.lookup_kind = 'vendor' AND owner.lookup_key = ultimate_vendor_id
