SELECT count(*) AS line_count, count(*) FILTER (is_closed) AS closed_lines, count(*) FILTER (NOT is_closed) AS open_lines,
       count(*) FILTER (wbs_validated) AS known_wbs_lines, count(wbs_number) FILTER (NOT wbs_validated) AS orphan_wbs_lines,
       count(*) FILTER (is_capex) AS capex_lines, count(*) FILTER (NOT is_capex) AS opex_lines,
       coalesce(sum(po_value_usd) FILTER (is_capex), 0) AS capex_value,
       count(*) FILTER (is_gts_blocked) AS gts_blocked_lines, count(*) FILTER (is_approval_blocked) AS approval_blocked_lines,
       count(*) FILTER (is_effectively_closed) AS effectively_closed_lines
FROM $kept_lines JOIN $line_status_flags USING (po_line_id)
