SELECT transaction_id, po_line_item_id, transaction_type, posting_date, coalesce(quantity, 0) AS quantity,
       coalesce(cost_impact_qty, 0) AS cost_impact_qty, coalesce(cost_impact_amount, 0) AS cost_impact_amount,
       coalesce(amount, 0) AS amount, min(loaded_at) OVER same_id AS created_at, loaded_at AS updated_at
FROM $transaction_loads
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY loaded_at = max(loaded_at) OVER same_id
