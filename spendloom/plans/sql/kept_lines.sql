-- The lines in scope, tidied, before anything is looked up.
SELECT * REPLACE (
           CASE WHEN class_number = 3021 AND coalesce(nis_line, '') = '' THEN 'Materials and Supplies'
                WHEN nis_line = 'Lease and Rent Total' THEN 'Lease and Rent'
                ELSE nis_line END AS nis_line,
           try_cast(regexp_extract(po_creation_date, '^\d{4}-\d\d-\d\d') AS DATE) AS po_creation_date),
       try_cast(regexp_extract(if(promised_date <> '', promised_date, requested_date), '^\d{4}-\d\d-\d\d') AS DATE)
           AS expected_delivery_date,
       coalesce(vendor_category = 'GLD' AND account_assignment_category IN ('K', 'P', 'S', 'V'), false) AS is_simple,
       po_receipt_status IS NOT DISTINCT FROM 'CLOSED PO' AS is_closed,
       -- The unit price as a fraction of whole numbers: cents per ten-thousandth of a unit.
       CAST(CAST(po_value_usd AS DECIMAL(38, 2)) * 100 AS HUGEINT) AS cents,
       nullif(CAST(CAST(ordered_qty AS DECIMAL(38, 4)) * 10000 AS HUGEINT), 0) AS units
FROM $raw_lines_with_exclusions
WHERE NOT excluded_class AND NOT excluded_nis
