-- The rows of the previous and the current load of transactions, with the time of each.
WITH batches AS (
    (WITH gr_postings AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
          ir_postings AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02')
     SELECT *, TIMESTAMPTZ '2026-02-02 06:00:00+00' AS loaded_at, 1 AS load_number FROM $build_po_transactions)
    UNION ALL
    SELECT *, TIMESTAMPTZ '2026-03-02 06:00:00+00', 2 FROM $build_po_transactions
)
SELECT batches.*, po_line_item_id FROM batches JOIN stored_lines USING (po_line_id) WHERE is_active
