WITH repeats AS (
    SELECT po_line_id, posting_date, abs(quantity) AS quantity, CAST(sum(sign(quantity)) AS BIGINT) AS copies,
           min(source_seq) FILTER (quantity > 0) AS first_source_seq
    FROM ir_postings WHERE posting_date IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING copies > 1
),
unpriced AS (SELECT *, quantity * (copies - 1) AS qty FROM repeats JOIN $kept_lines USING (po_line_id))
SELECT po_line_id, posting_date, quantity, copies, first_source_seq, priced AS surplus_value FROM $amounts_at_line_price
