WITH judged AS (
    SELECT *, CASE WHEN decision IS NULL THEN 'none'
                   WHEN decision.verdict = 'confirm' THEN 'confirmed'
                   WHEN decision.verdict = 'change' AND decision.new_cost_breakdown_id IN (SELECT cost_breakdown_id FROM cost_breakdown)
                       THEN 'changed'
                   ELSE 'refused' END AS outcome
    FROM po_mappings
    WHERE decision.verdict IS DISTINCT FROM 'reject'
)
SELECT mapping_id, po_line_item_id, if(outcome = 'changed', decision.new_cost_breakdown_id, cost_breakdown_id) AS cost_breakdown_id,
       mapped_amount, if(outcome = 'changed', 'manual', mapping_source) AS mapping_source,
       if(outcome = 'changed', NULL, rule_id) AS rule_id,
       if(outcome IN ('confirmed', 'changed'), false, requires_confirmation) AS requires_confirmation,
       if(outcome IN ('confirmed', 'changed'), TIMESTAMPTZ '2026-03-02 06:00:00+00', confirmed_at) AS confirmed_at, outcome
FROM judged
