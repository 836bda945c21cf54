WITH active AS (FROM stored_lines WHERE is_active),
exposures AS (FROM $build_grir_exposures JOIN po_lines USING (po_line_id)),
transactions AS (FROM $build_po_transactions),
active_raw AS (FROM active JOIN $raw_lines_with_exclusions USING (po_line_id))
SELECT 'exposure_closed' AS rule_name, count(*) AS violations FROM exposures
          WHERE po_line_id IN (SELECT po_line_id FROM active WHERE po_receipt_status = 'CLOSED PO')
UNION ALL SELECT 'exposure_vendor', count(*) FROM exposures WHERE vendor_category IS DISTINCT FROM 'GLD'
UNION ALL SELECT 'exposure_account', count(*) FROM exposures WHERE coalesce(account_assignment_category, '') NOT IN ('K', 'P', 'S', 'V')
UNION ALL SELECT 'exposure_positive', count(*) FROM exposures WHERE grir_qty <= 0
UNION ALL SELECT 'exposure_bucket', count(*) FROM exposures
          WHERE time_bucket NOT IN ('<1 month', '1-3 months', '3-6 months', '6-12 months', '>1 year')
UNION ALL SELECT 'excluded_class', count(*) FROM active_raw WHERE excluded_class
UNION ALL SELECT 'excluded_nis', count(*) FROM active_raw WHERE excluded_nis
UNION ALL SELECT 'transaction_type', count(*) FROM transactions WHERE transaction_type NOT IN ('GR', 'IR')
UNION ALL SELECT 'exposure_orphans', count(DISTINCT po_line_id) FROM exposures ANTI JOIN active USING (po_line_id)
UNION ALL SELECT 'transaction_orphans', count(DISTINCT po_line_id) FROM transactions ANTI JOIN active USING (po_line_id)
