WITH taken AS (
    SELECT mapping_id, project_id, cost_impact_value, CAST(date_trunc('month', posting_date) AS DATE) AS month_start, cost_impact_amount
    FROM $mapping_detail LEFT JOIN (FROM $cost_impact_ledger WHERE posting_date IS NOT NULL) USING (po_line_id)
    WHERE cost_breakdown_id IS NOT NULL AND cost_impact_value > 0
),
entries AS (
    SELECT project_id, month_start, cost_impact_amount AS amount FROM taken WHERE month_start IS NOT NULL
    UNION ALL SELECT project_id, coalesce(max(month_start), DATE '2026-03-01'), cost_impact_value - coalesce(sum(cost_impact_amount), 0)
    FROM taken GROUP BY mapping_id, project_id, cost_impact_value
),
months AS (
    SELECT project_id, CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM entries GROUP BY project_id
),
costs AS (SELECT project_id, month_start, coalesce(sum(amount), 0) AS cost_amount FROM months LEFT JOIN entries USING (project_id, month_start) GROUP BY ALL)
SELECT costs.*, sum(cost_amount) OVER (PARTITION BY project_id ORDER BY month_start) AS cumulative_cost, total_budget,
       total_budget - cumulative_cost AS remaining_budget
FROM costs JOIN $latest_budget USING (project_id)
