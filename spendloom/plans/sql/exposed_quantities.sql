-- The exposed lines with their received and invoiced totals.
SELECT po_line_id, coalesce(sum(quantity) FILTER (posting_type = 'GR'), 0) AS received_qty,
       coalesce(sum(quantity) FILTER (posting_type = 'IR'), 0) AS invoiced_qty, grir_qty, grir_value, max(posting_date) AS last_posting_date
FROM $build_grir_exposures JOIN $all_postings USING (po_line_id)
GROUP BY ALL
