SELECT po_line_id, rule_id, cost_breakdown_id, mapped_amount, requires_confirmation FROM $match_pre_mappings
