WITH unpriced AS (SELECT *, quantity AS qty FROM ir_postings JOIN $kept_lines USING (po_line_id))
SELECT source_seq, po_line_id, posting_date, quantity, priced AS invoice_amount FROM $amounts_at_line_price
