SELECT cost_breakdown_id, project_id, old_version, new_version, coalesce(old_cost, 0) AS old_cost,
       coalesce(new_cost, 0) AS new_cost, coalesce(new_cost, 0) - coalesce(old_cost, 0) AS delta
FROM $version_costs
WHERE old_version IS NOT NULL AND entries > 0
