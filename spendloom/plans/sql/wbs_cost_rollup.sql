WITH nodes AS (
    SELECT unnest(['wbs', 'operation', 'project']) AS rollup_level, unnest([wbs_number, operation_number, project_number]) AS node, *
    FROM $kept_lines JOIN $line_open_balances USING (po_line_id) JOIN $build_wbs_details USING (wbs_number)
)
SELECT rollup_level, node, count(*) AS line_count, count(DISTINCT po_number) AS po_count,
       coalesce(sum(po_value_usd), 0) AS po_value_usd, coalesce(sum(cost_impact_value), 0) AS cost_impact_value,
       coalesce(sum(open_po_value), 0) AS open_po_value
FROM nodes
WHERE node IS NOT NULL
GROUP BY rollup_level, node
