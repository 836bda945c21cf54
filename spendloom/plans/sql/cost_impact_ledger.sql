WITH unpriced AS (
    SELECT *, if(is_simple, quantity, greatest(received, invoiced)
              - lag(greatest(received, invoiced), 1, 0) OVER (PARTITION BY po_line_id ORDER BY place)) AS qty
    FROM $running_quantities
)
SELECT posting_type, source_seq, po_line_id, posting_date, quantity,
       CAST(qty AS DECIMAL(18, 4)) AS cost_impact_qty, priced AS cost_impact_amount
FROM $amounts_at_line_price
WHERE NOT (is_simple AND posting_type = 'IR')
