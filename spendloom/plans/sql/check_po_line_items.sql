WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (copies > 1) AS id_unique,
           count(*) FILTER (NOT regexp_full_match(po_number, '[0-9]+')) AS po_number_integer,
           count(*) FILTER (line_item_number < 0) AS line_number_non_negative,
           count(*) FILTER (NOT regexp_full_match(plant_code, '[0-9]+')) AS plant_integer,
           count(*) - count(ordered_qty) AS ordered_qty_filled,
           count(*) - count(po_value_usd) AS po_value_usd_filled,
           count(*) - count(open_po_qty) AS open_po_qty_filled,
           count(*) - count(open_po_value) AS open_po_value_filled,
           count(*) - count(cost_impact_value) AS cost_impact_value_filled,
           count(*) FILTER (open_po_qty < -1000) AS open_qty_floor,
           count(*) FILTER (open_po_value < -1000000) AS open_value_floor,
           count(*) FILTER (list_count([fmt_po, wbs_validated, is_capex, is_gts_blocked, is_approval_blocked, is_effectively_closed]) < 6
                            OR po_lifecycle_status NOT IN ('open', 'closed', 'gts_blocked', 'pending_approval')) AS status_valid
    FROM (SELECT *, count(*) OVER (PARTITION BY po_line_id) AS copies FROM $build_po_line_items)
)
SELECT rule_name, 'error' AS severity, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failing_rows)
