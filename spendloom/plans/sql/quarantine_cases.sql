WITH early_receipts AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
early_invoices AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02'),
early_reports AS (FROM wbs_reports WHERE first_seen <= DATE '2026-02-02'),
runs AS (
    (WITH gr_postings AS (FROM early_receipts), ir_postings AS (FROM early_invoices),
          wbs_reports AS (FROM early_reports)
     SELECT DATE '2026-02-02' AS day, * FROM $quarantine_failing_rows)
    UNION ALL SELECT DATE '2026-03-02', * FROM $quarantine_failing_rows
)
SELECT dataset, row_key, rule_name, min(day) AS opened_on,
       if(max(day) < DATE '2026-03-02', DATE '2026-03-02', NULL) AS closed_on,
       CAST(DATE '2026-03-02' - min(day) AS INT) AS days_open
FROM (SELECT *, unnest(broken_rules) AS rule_name FROM runs)
WHERE dataset IN ('po_line_items', 'po_transactions', 'grir_exposures', 'wbs_details')
GROUP BY dataset, row_key, rule_name
