WITH months AS (
    SELECT p.po_line_id, coalesce(strftime(p.posting_date, '%Y-%m'), 'undated') AS posting_month,
           coalesce(sum(p.quantity) FILTER (posting_type = 'GR'), 0) AS received_qty,
           coalesce(sum(p.quantity) FILTER (posting_type = 'IR'), 0) AS invoiced_qty,
           coalesce(sum(cost_impact_amount), 0) AS cost_amount,
           max(CASE WHEN first_seen <= DATE '2026-02-02' THEN 1 WHEN first_seen <= DATE '2026-02-23' THEN 2 ELSE 3 END) AS batch
    FROM $running_quantities p LEFT JOIN $cost_impact_ledger USING (posting_type, source_seq)
    GROUP BY ALL
)
SELECT po_line_id, posting_month,
       sum(received_qty) OVER so_far - received_qty AS opening_received_qty,
       sum(invoiced_qty) OVER so_far - invoiced_qty AS opening_invoiced_qty,
       sum(received_qty) OVER so_far AS closing_received_qty,
       sum(invoiced_qty) OVER so_far AS closing_invoiced_qty,
       cost_amount, sum(cost_amount) OVER so_far AS closing_cost, max(batch) OVER so_far AS last_batch
FROM months
WINDOW so_far AS (PARTITION BY po_line_id ORDER BY posting_month)
