SELECT printf('%s-%s-%s-%03d', po_line_id, posting_type, strftime(day, '%Y%m%d'),
              row_number() OVER (PARTITION BY po_line_id, posting_type, day ORDER BY source_seq)) AS transaction_id,
       po_line_id, posting_type AS transaction_type, day AS posting_date, quantity,
       cost_impact_qty, cost_impact_amount, cost_impact_amount AS amount
FROM (SELECT *, coalesce(posting_date, DATE '1900-01-01') AS day FROM $cost_impact_ledger)
