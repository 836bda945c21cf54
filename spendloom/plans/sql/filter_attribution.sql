WITH kept AS (SELECT po_line_id FROM $kept_lines),
charged(dataset, outcome, one) AS (
    SELECT 'po_lines', CASE WHEN excluded_class THEN 'valuation_class' WHEN excluded_nis THEN 'nis_line' ELSE 'kept' END, 1
    FROM $raw_lines_with_exclusions
    UNION ALL
    SELECT 'gr_postings', CASE WHEN quantity = 0 THEN 'zero_quantity' WHEN po_line_id IN (FROM kept) THEN 'kept' ELSE 'no_line' END, 1
    FROM gr_postings
    UNION ALL
    SELECT 'ir_postings', if(po_line_id IN (FROM kept), 'kept', 'no_line'), 1 FROM ir_postings
    UNION ALL
    SELECT 'reservations', CASE WHEN is_internal THEN 'internal_transfer' WHEN reservation_line_id IS NULL THEN 'null_id' ELSE 'kept' END, 1
    FROM $normalised_reservations WHERE is_newest
),
listed(dataset, outcome) AS (
    SELECT 'po_lines', unnest(['valuation_class', 'nis_line', 'kept'])
    UNION ALL SELECT 'gr_postings', unnest(['zero_quantity', 'no_line', 'kept'])
    UNION ALL SELECT 'ir_postings', unnest(['no_line', 'kept'])
    UNION ALL SELECT 'reservations', unnest(['internal_transfer', 'null_id', 'kept'])
),
counts AS (SELECT dataset, outcome, count(one) AS row_count FROM listed LEFT JOIN charged USING (dataset, outcome) GROUP BY ALL)
SELECT *, sum(if(outcome = 'kept', -row_count, row_count)) OVER (PARTITION BY dataset) > 0 AS high_drop_rate
FROM counts
