-- The lines invoiced ahead of their receipts, before they are aged.
SELECT po_line_id, cents, units, arg_max(net, place) AS qty,
       last(posting_date ORDER BY place) FILTER (net > 0 AND net_before <= 0) AS first_exposure_date
FROM $running_quantities
WHERE is_simple AND NOT is_closed
GROUP BY po_line_id, cents, units
HAVING qty > 0
