WITH checked(constraint_name, fails) AS (
    SELECT 'line_unique', count(*) OVER (PARTITION BY po_line_id) > 1 FROM stored_lines
    UNION ALL SELECT 'mapping_line_unique', count(*) OVER (PARTITION BY po_line_item_id) > 1 FROM po_mappings
    UNION ALL SELECT 'rule_unique', count(*) OVER (PARTITION BY pr_number, pr_line) > 1 FROM pr_pre_mappings WHERE pr_line IS NOT NULL
    UNION ALL SELECT 'mapping_line', po_line_item_id NOT IN (SELECT po_line_item_id FROM stored_lines) FROM po_mappings
    UNION ALL SELECT 'mapping_budget', cost_breakdown_id NOT IN (SELECT cost_breakdown_id FROM cost_breakdown)
              FROM po_mappings WHERE cost_breakdown_id IS NOT NULL
    UNION ALL SELECT 'mapping_project', project_id NOT IN (SELECT project_id FROM projects) FROM po_mappings WHERE project_id IS NOT NULL
    UNION ALL SELECT 'mapping_rule', rule_id NOT IN (SELECT rule_id FROM pr_pre_mappings) FROM po_mappings WHERE rule_id IS NOT NULL
    UNION ALL SELECT 'rule_budget', cost_breakdown_id NOT IN (SELECT cost_breakdown_id FROM cost_breakdown) FROM pr_pre_mappings
    UNION ALL SELECT 'budget_project', project_id NOT IN (SELECT project_id FROM projects) FROM cost_breakdown
    UNION ALL SELECT 'forecast_version', (f.version_id IN (SELECT unnest(forecast_versions).version_id FROM projects)) IS NOT TRUE
              FROM (SELECT unnest(forecasts) AS f FROM cost_breakdown) WHERE f.version_id IS NOT NULL
)
SELECT constraint_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failing_rows
FROM unnest(['line_unique', 'mapping_line_unique', 'rule_unique', 'mapping_line', 'mapping_budget', 'mapping_project',
             'mapping_rule', 'rule_budget', 'budget_project', 'forecast_version']) listed(constraint_name)
LEFT JOIN checked USING (constraint_name)
GROUP BY constraint_name
