SELECT po_number, count(*) AS line_count, count(*) FILTER (po_lifecycle_status <> 'closed') AS unfinished_lines,
       count(*) FILTER (po_lifecycle_status IN ('gts_blocked', 'pending_approval')) AS blocked_lines,
       coalesce(sum(po_value_usd), 0) AS po_value_usd, coalesce(sum(cost_impact_value), 0) AS cost_impact_value,
       coalesce(sum(open_po_value), 0) AS open_po_value,
       min(expected_delivery_date) FILTER (po_lifecycle_status <> 'closed') AS next_delivery_date
FROM $build_po_line_items
GROUP BY po_number
