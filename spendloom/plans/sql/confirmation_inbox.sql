SELECT r.rule_id, pr_number, rule_status, b.project_id, count(*) AS pending_count, sum(mapped_amount) AS pending_amount,
       count(DISTINCT po_number) AS po_count, min(m.created_at) AS oldest_created_at
FROM po_mappings m
JOIN pr_pre_mappings r ON r.rule_id = m.rule_id
LEFT JOIN cost_breakdown b ON b.cost_breakdown_id = r.cost_breakdown_id
LEFT JOIN stored_lines USING (po_line_item_id)
WHERE requires_confirmation
GROUP BY ALL
