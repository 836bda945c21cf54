-- The postings of kept lines in order, with the quantities received and invoiced so far.
SELECT *, invoiced - received AS net, lag(invoiced - received, 1, 0) OVER (PARTITION BY po_line_id ORDER BY place) AS net_before
FROM (
    SELECT p.*, is_simple, is_closed, cents, units,
           row_number() OVER so_far AS place,
           sum(if(posting_type = 'GR', coalesce(quantity, 0), 0)) OVER so_far AS received,
           sum(if(posting_type = 'IR', coalesce(quantity, 0), 0)) OVER so_far AS invoiced
    FROM $all_postings p JOIN $kept_lines USING (po_line_id)
    WHERE posting_type = 'IR' OR quantity IS DISTINCT FROM 0
    WINDOW so_far AS (PARTITION BY po_line_id ORDER BY posting_date NULLS LAST, posting_type, source_seq ROWS UNBOUNDED PRECEDING)
)
