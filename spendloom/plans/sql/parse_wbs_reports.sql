WITH cells AS (
    SELECT *, CASE WHEN report_level = 'Project' THEN string_split(wbs_cell, ',') ELSE [wbs_cell] END AS parts
    FROM wbs_reports WHERE report_level IN ('Project', 'Operation', 'Operation Activity')
),
entries AS (
    SELECT *, regexp_extract(entry, 'J\.\d{2}\.\d{6}') AS wbs_number, regexp_extract(entry, '\(([A-Z]+)\)', 1) AS bracket
    FROM (SELECT *, unnest(parts) AS entry, generate_subscripts(parts, 1) AS entry_position FROM cells)
)
SELECT source_seq, CAST(entry_position AS INT) AS entry_position, wbs_number, report_level AS wbs_source,
       nullif(list_filter(
           CASE report_level
               WHEN 'Project' THEN [bracket]
               WHEN 'Operation' THEN list_transform(string_split(sbl_cell, ','),
                   lambda code: regexp_replace(code, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'))
               ELSE [coalesce(sbl.lookup_value, bracket)] END,
           lambda code: code <> ''), []) AS sub_business_lines,
       if(report_level = 'Project' AND regexp_full_match(coalesce(rig, ''), '[\s\v\x85\pZ]*'), project_type, rig) AS rig,
       district.lookup_value AS location
FROM entries
LEFT JOIN code_lookups district ON district.lookup_kind = 'district' AND district.lookup_key = ops_district
LEFT JOIN code_lookups sbl ON sbl.lookup_kind = 'sbl_name' AND sbl.lookup_key = sbl_cell
WHERE wbs_number <> ''
