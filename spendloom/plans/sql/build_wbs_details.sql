SELECT wbs_number, wbs_source, project_number, if(wbs_source = 'Project', NULL, operation_number) AS operation_number,
       if(wbs_source = 'Operation Activity', ops_activity_number, NULL) AS ops_activity_number,
       wbs_name, client_name, e.rig, ops_district, location, sub_business_lines
FROM $parse_wbs_reports e JOIN wbs_reports USING (source_seq)
QUALIFY row_number() OVER (
    PARTITION BY wbs_number
    ORDER BY CASE wbs_source WHEN 'Project' THEN 1 WHEN 'Operation' THEN 2 ELSE 3 END, source_seq, entry_position) = 1
