WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (coalesce(transaction_id, '') = '' OR coalesce(po_line_id, '') = '') AS keys_filled,
           count(*) FILTER (transaction_type NOT IN ('GR', 'IR')) AS type_valid,
           (SELECT count(*) - count(posting_date) FROM $cost_impact_ledger) AS posting_date_filled,
           count(*) - count(quantity) AS quantity_filled,
           count(*) - count(cost_impact_qty) AS cost_impact_qty_filled,
           count(*) - count(cost_impact_amount) AS cost_impact_amount_filled,
           count(*) - count(amount) AS amount_filled,
           count(*) FILTER (copies > 1) AS id_unique
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM $build_po_transactions)
)
SELECT rule_name, if(rule_name = 'id_unique', 'warning', 'error') AS severity, checked_rows, failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failing_rows)
