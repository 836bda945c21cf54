WITH lines AS (
    SELECT project_id, unnest(['po', 'project']) AS rollup_level, unnest([po_number, '']) AS po_number,
           mapped_amount, vendor_name, location, nis_line
    FROM $mapping_detail WHERE is_active AND project_id IS NOT NULL
),
voted AS (
    SELECT *, count(vendor_name) OVER (PARTITION BY project_id, rollup_level, po_number, vendor_name) AS vendor_votes,
           count(location) OVER (PARTITION BY project_id, rollup_level, po_number, location) AS location_votes,
           count(nis_line) OVER (PARTITION BY project_id, rollup_level, po_number, nis_line) AS nis_votes
    FROM lines
)
SELECT project_id, rollup_level, po_number, count(*) AS line_count, sum(mapped_amount) AS mapped_amount,
       first(vendor_name ORDER BY vendor_votes DESC, vendor_name) AS vendor_name,
       first(location ORDER BY location_votes DESC, location) AS location,
       first(nis_line ORDER BY nis_votes DESC, nis_line) AS nis_line
FROM voted
GROUP BY project_id, rollup_level, po_number
