WITH vendors AS (
    SELECT coalesce(location, 'Unassigned') AS location, vendor_id, count(*) AS line_count,
           coalesce(sum(grir_value), 0) AS exposure_value, max(days_open) AS max_days_open
    FROM $build_grir_exposures JOIN $clean_po_lines USING (po_line_id)
    WHERE vendor_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY exposure_value DESC, vendor_id) AS INT) AS vendor_rank,
       vendor_id, line_count, exposure_value, max_days_open
FROM vendors
QUALIFY vendor_rank <= 10
