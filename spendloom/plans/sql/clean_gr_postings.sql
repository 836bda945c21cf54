WITH unpriced AS (
    SELECT *, quantity AS qty FROM gr_postings JOIN $kept_lines USING (po_line_id) WHERE quantity IS DISTINCT FROM 0
)
SELECT source_seq, po_line_id, posting_date, quantity, priced AS gr_amount FROM $amounts_at_line_price
