-- Every receipt with its amount, or the reason why it has none.
SELECT p.source_seq, p.po_line_id, p.posting_date, p.quantity,
       CASE WHEN p.quantity = 0 THEN 'zero_quantity' WHEN c.source_seq IS NULL THEN 'no_line' ELSE 'priced' END AS outcome, gr_amount
FROM gr_postings p LEFT JOIN $clean_gr_postings c ON c.source_seq = p.source_seq
