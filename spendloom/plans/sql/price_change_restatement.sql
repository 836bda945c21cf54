-- The postings of the last load, valued once at the stored prices and once at the exported ones.
WITH early_receipts AS (FROM gr_postings WHERE first_seen <= DATE '2026-02-02'),
early_invoices AS (FROM ir_postings WHERE first_seen <= DATE '2026-02-02'),
loaded_lines AS (
    SELECT l.* REPLACE (s.ordered_qty AS ordered_qty, s.po_value_usd AS po_value_usd)
    FROM po_lines l JOIN stored_lines s USING (po_line_id) WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY po_line_item_id) = 1
),
stored_cost AS (
    WITH gr_postings AS (FROM early_receipts), ir_postings AS (FROM early_invoices), po_lines AS (FROM loaded_lines)
    FROM $monthly_ledger_balances
),
exported_cost AS (
    WITH gr_postings AS (FROM early_receipts), ir_postings AS (FROM early_invoices)
    FROM $monthly_ledger_balances
),
changed AS (
    SELECT po_line_id, ordered_qty, po_value_usd FROM po_lines
    EXCEPT SELECT po_line_id, ordered_qty, po_value_usd FROM loaded_lines
)
SELECT 1 AS revaluation, po_line_id, posting_month, if(s.last_batch IS NULL, 'new_line', 'repriced') AS reason,
       coalesce(s.cost_amount, 0) AS cost_before, e.cost_amount AS cost_after, cost_after - cost_before AS cost_change
FROM exported_cost e JOIN changed USING (po_line_id) LEFT JOIN stored_cost s USING (po_line_id, posting_month)
