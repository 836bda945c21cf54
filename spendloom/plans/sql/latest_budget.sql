SELECT project_id, list_max([v.version_number FOR v IN forecast_versions]) AS latest_version, coalesce(budget, 0) AS total_budget
FROM projects LEFT JOIN (SELECT project_id, sum(new_cost) AS budget FROM $version_costs GROUP BY ALL) USING (project_id)
