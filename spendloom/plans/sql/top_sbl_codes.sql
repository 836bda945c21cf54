SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sbl_code) AS INT) AS code_rank, sbl_code,
       count(*) AS occurrences, count(DISTINCT wbs_number) AS wbs_count
FROM (SELECT wbs_number, unnest(sub_business_lines) AS sbl_code FROM $build_wbs_details)
GROUP BY sbl_code
QUALIFY code_rank <= 10
