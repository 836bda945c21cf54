WITH totals AS (
    SELECT po_line_id, ordered_qty,
           coalesce(sum(quantity) FILTER (posting_type = 'GR'), 0) AS received_qty,
           coalesce(sum(quantity) FILTER (posting_type = 'IR'), 0) AS invoiced_qty
    FROM $kept_lines LEFT JOIN $all_postings USING (po_line_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN ordered_qty IS NULL THEN 'no_order_qty'
               WHEN received_qty = 0 AND invoiced_qty = 0 THEN 'untouched'
               WHEN received_qty > ordered_qty OR invoiced_qty > ordered_qty THEN 'over_ordered_qty'
               WHEN invoiced_qty > received_qty THEN 'invoiced_ahead'
               WHEN received_qty > invoiced_qty THEN 'received_ahead'
               WHEN received_qty = ordered_qty AND invoiced_qty = ordered_qty THEN 'complete'
               ELSE 'partial' END AS match_status
FROM totals
