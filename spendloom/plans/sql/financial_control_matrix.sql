WITH spend AS (
    SELECT cost_breakdown_id, sum(s.mapped_amount) AS committed, sum(actual_amount) AS actual, sum(future_amount) AS future
    FROM $split_mapped_amount s JOIN po_mappings USING (mapping_id)
    GROUP BY ALL
)
SELECT project_id, cost_line, coalesce(sum(new_cost), 0) AS total_budget, coalesce(sum(committed), 0) AS committed_amount,
       coalesce(sum(actual), 0) AS actual_amount, coalesce(sum(future), 0) AS future_amount,
       total_budget - committed_amount AS uncommitted_budget
FROM $version_costs LEFT JOIN spend USING (cost_breakdown_id)
GROUP BY project_id, cost_line
