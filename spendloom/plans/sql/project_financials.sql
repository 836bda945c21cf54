WITH budgets AS (SELECT project_id, sum(new_cost) AS budget FROM $version_costs GROUP BY ALL),
spend AS (
    SELECT project_id, is_active, po_number, CAST(mapped_amount AS DECIMAL(24, 2)) AS amount, coalesce(cost_impact_pct, 0.6) AS share
    FROM $mapping_detail WHERE cost_breakdown_id IS NOT NULL
)
SELECT project_id, project_name, sub_business_line, coalesce(budget, 0) AS total_budget,
       coalesce(sum(amount), 0) AS total_committed, coalesce(sum(amount * share), 0) AS actual_pl_impact,
       coalesce(sum(amount * (1 - share)), 0) AS future_pl_impact,
       count(DISTINCT po_number) FILTER (is_active) AS po_count, count(*) FILTER (is_active) AS line_item_count
FROM projects LEFT JOIN budgets USING (project_id) LEFT JOIN spend USING (project_id)
GROUP BY ALL
