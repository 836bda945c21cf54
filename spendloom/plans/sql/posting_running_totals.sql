SELECT posting_type, source_seq, po_line_id, posting_date, quantity,
       coalesce(sum(quantity) FILTER (posting_type = 'GR') OVER so_far, 0) AS received_so_far,
       coalesce(sum(quantity) FILTER (posting_type = 'IR') OVER so_far, 0) AS invoiced_so_far
FROM $all_postings SEMI JOIN $kept_lines USING (po_line_id)
WINDOW so_far AS (PARTITION BY po_line_id ORDER BY posting_date NULLS LAST, posting_type, source_seq)
