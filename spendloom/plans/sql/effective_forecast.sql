SELECT cost_breakdown_id, project_id, CAST(coalesce(new_version, 0) AS BIGINT) + 1 AS next_version,
       coalesce(edited_cost, new_cost, budget_cost) AS effective_cost,
       CASE WHEN edited_cost IS NOT NULL THEN 'edit' WHEN new_cost IS NOT NULL THEN 'forecast' ELSE 'baseline' END AS cost_source
FROM $version_costs
