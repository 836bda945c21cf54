WITH lines AS (
    SELECT CASE WHEN b.po_line_id IS NULL AND is_active THEN 'deactivate'
                WHEN b.po_line_id IS NULL THEN 'stay_inactive'
                WHEN s.po_line_id IS NULL THEN 'insert'
                WHEN NOT is_active THEN 'reactivate'
                WHEN (s.po_number, s.ordered_qty, s.po_value_usd, s.wbs_number, s.po_receipt_status) IS DISTINCT FROM
                     (b.po_number, coalesce(b.ordered_qty, 0), coalesce(b.po_value_usd, 0), b.wbs_number, b.po_receipt_status)
                    THEN 'change'
                ELSE 'same' END AS load_action,
           s.po_value_usd AS stored_value, b.po_value_usd AS batch_value, 1 AS one
    FROM stored_lines s FULL JOIN $kept_lines b ON s.po_line_id = b.po_line_id
)
SELECT load_action, count(one) AS line_count, coalesce(sum(stored_value), 0) AS value_before,
       coalesce(sum(batch_value), 0) AS value_in_batch
FROM unnest(['insert', 'reactivate', 'change', 'same', 'deactivate', 'stay_inactive']) actions(load_action)
LEFT JOIN lines USING (load_action)
GROUP BY load_action
