SELECT po_line_id,
       coalesce(vendor_category = 'OPS', false) AS fmt_po,
       coalesce(wbs_number IN (SELECT wbs_number FROM $parse_wbs_reports), false) AS wbs_validated,
       coalesce(starts_with(wbs_number, 'C.'), false) AS is_capex,
       coalesce(contains(lower(po_gts_status), 'gts blocked'), false) AS is_gts_blocked,
       coalesce(regexp_full_match(lower(po_approval_status), '[\s\v\x85\pZ]*blocked[\s\v\x85\pZ]*'), false) AS is_approval_blocked,
       coalesce(regexp_full_match(lower(po_receipt_status), '[\s\v\x85\pZ]*closed po[\s\v\x85\pZ]*'), false)
           OR (coalesce(open_po_qty, 0) = 0 AND coalesce(open_po_value, 0) = 0) AS is_effectively_closed,
       CASE WHEN is_effectively_closed THEN 'closed'
            WHEN is_gts_blocked THEN 'gts_blocked'
            WHEN is_approval_blocked THEN 'pending_approval'
            ELSE 'open' END AS po_lifecycle_status
FROM $kept_lines JOIN $line_open_balances USING (po_line_id)
