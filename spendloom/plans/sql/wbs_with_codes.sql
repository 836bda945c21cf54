SELECT wbs_number, wbs_source, sub_business_lines, list_has_all(sub_business_lines, ['PUMP', 'INSP']) AS has_all
FROM $build_wbs_details
WHERE list_has_any(sub_business_lines, ['PUMP', 'INSP'])
