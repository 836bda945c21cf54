WITH rules AS (SELECT lookup_key, lookup_value, unnest(unit_rules) AS r FROM code_lookups WHERE lookup_kind = 'business_unit')
SELECT DISTINCT lookup_key AS unit_key, po_line_id, lookup_value AS unit_label, l.sub_business_line, location, po_value_usd
FROM $clean_po_lines l
JOIN rules ON r.sub_business_line = l.sub_business_line AND (r.only_location IS NULL OR r.only_location = location)
