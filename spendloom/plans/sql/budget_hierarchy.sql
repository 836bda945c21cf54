WITH leaves AS (
    SELECT *, unnest([1, 2, 3, 4]) AS depth,
           (SELECT coalesce(sum(mapped_amount), 0) FROM po_mappings m WHERE m.cost_breakdown_id = b.cost_breakdown_id) AS committed
    FROM cost_breakdown b JOIN projects USING (project_id)
)
SELECT project_id, depth, sub_business_line, if(depth >= 2, cost_line, '') AS cost_line, if(depth >= 3, spend_type, '') AS spend_type,
       if(depth >= 4, spend_sub_category, '') AS spend_sub_category,
       count(*) AS budget_lines, sum(budget_cost) AS budget_cost, sum(committed) AS committed_amount
FROM leaves
GROUP BY 1, 2, 3, 4, 5, 6
