WITH parsed AS (FROM $parse_wbs_reports),
details AS (SELECT *, count(*) OVER (PARTITION BY wbs_number) AS copies FROM $build_wbs_details),
reports AS (
    SELECT regexp_full_match(coalesce(wbs_cell, ''), '[\s\v\x85\pZ]*') AS is_blank, source_seq IN (SELECT source_seq FROM parsed) AS is_parsed
    FROM wbs_reports WHERE report_level IN ('Project', 'Operation', 'Operation Activity')
)
SELECT 'cell_filled' AS rule_name, 'warning' AS severity, count(*) AS checked_rows, count(*) FILTER (is_blank) AS failing_rows FROM reports
UNION ALL SELECT 'cell_parsed', 'warning', count(*), count(*) FILTER (NOT is_blank AND NOT is_parsed) FROM reports
UNION ALL SELECT 'entry_unique', 'warning', count(*), count(*) - (SELECT count(*) FROM details) FROM parsed
UNION ALL SELECT 'number_format', 'warning', count(*), count(*) FILTER (NOT regexp_full_match(wbs_number, 'J\.\d{2}\.\d{6}')) FROM details
UNION ALL SELECT 'number_unique', 'error', count(*), count(*) FILTER (wbs_number IS NULL OR copies > 1) FROM details
UNION ALL SELECT 'source_valid', 'error', count(*), count(*) FILTER (wbs_source NOT IN ('Project', 'Operation', 'Operation Activity')) FROM details
