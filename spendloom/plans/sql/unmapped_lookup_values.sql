WITH reports AS (FROM wbs_reports WHERE source_seq IN (SELECT source_seq FROM $parse_wbs_reports)),
used(lookup_kind, lookup_key) AS (
    SELECT 'district', ops_district FROM reports
    UNION ALL SELECT 'sbl_name', sbl_cell FROM reports WHERE report_level = 'Operation Activity'
    UNION ALL SELECT 'plant', plant_code FROM $kept_lines
)
SELECT lookup_kind, lookup_key AS raw_value, count(*) AS row_count
FROM used ANTI JOIN code_lookups USING (lookup_kind, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
