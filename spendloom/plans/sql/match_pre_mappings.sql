SELECT po_line_id, rule_id, cost_breakdown_id, coalesce(po_value_usd, 0) AS mapped_amount, 'pre-mapping' AS mapping_source,
       'system' AS mapped_by, 'Auto-matched from PR ' || l.pr_number AS mapping_notes, true AS requires_confirmation
FROM $unmapped_lines l
JOIN po_lines USING (po_line_id)
JOIN pr_pre_mappings r ON r.pr_number = l.pr_number AND (r.pr_line IS NULL OR r.pr_line = l.pr_line)
WHERE rule_status = 'active'
QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY r.pr_line IS NULL, created_at NULLS LAST, rule_id) = 1
