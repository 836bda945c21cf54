SELECT rule_status, count(DISTINCT rule_id) AS rule_count, count(rule_id) FILTER (mapping_id IS NULL) AS unmatched_rules,
       count(DISTINCT rule_id) FILTER (requires_confirmation) AS pending_rules, count(*) FILTER (requires_confirmation) AS pending_count,
       count(*) FILTER (NOT requires_confirmation) AS confirmed_count, coalesce(sum(mapped_amount) FILTER (requires_confirmation), 0) AS pending_amount
FROM unnest(['active', 'closed', 'expired', 'cancelled']) usual(rule_status)
FULL JOIN pr_pre_mappings USING (rule_status) LEFT JOIN po_mappings USING (rule_id)
GROUP BY ALL
