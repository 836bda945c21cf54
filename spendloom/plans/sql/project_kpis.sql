WITH first_orders AS (
    SELECT project_id, min(po_creation_date) AS first_order
    FROM $mapping_detail JOIN $kept_lines USING (po_line_id) WHERE cost_breakdown_id IS NOT NULL GROUP BY ALL
)
SELECT project_id, CAST(total_budget AS DECIMAL(38, 8)) - actual_pl_impact AS budget_variance,
       100 * actual_pl_impact::DOUBLE / nullif(total_budget, 0)::DOUBLE AS utilisation_pct,
       coalesce(start_date, first_order, DATE '2024-01-01') AS burn_start,
       if(burn_start < DATE '2026-03-02', (DATE '2026-03-02' - burn_start) / 30.4375, NULL) AS months_elapsed,
       actual_pl_impact::DOUBLE / months_elapsed AS burn_rate
FROM $project_financials JOIN projects USING (project_id) LEFT JOIN first_orders USING (project_id)
