WITH totals AS (
    SELECT po_line_id, sum(cost_impact_qty) AS qty, sum(cost_impact_amount) AS amount FROM $cost_impact_ledger GROUP BY ALL
),
lines AS (
    SELECT *, least(greatest(CAST(coalesce(amount, 0) * 100 AS HUGEINT), 0), cents) * 1000000 AS scaled,
           2 * (scaled // (2 * nullif(cents, 0))) + round_even(scaled % (2 * nullif(cents, 0)) / nullif(cents, 0), 0) AS millionths
    FROM $kept_lines LEFT JOIN totals USING (po_line_id)
)
SELECT po_line_id,
       CAST(if(is_closed, 0, ordered_qty - coalesce(qty, 0)) AS DECIMAL(18, 4)) AS open_po_qty,
       CAST(if(is_closed, 0, po_value_usd - coalesce(amount, 0)) AS DECIMAL(18, 2)) AS open_po_value,
       CAST(if(is_closed, po_value_usd, coalesce(amount, 0)) AS DECIMAL(18, 2)) AS cost_impact_value,
       CAST(CASE WHEN is_closed THEN 1 WHEN po_value_usd > 0 THEN millionths / 1e6 END AS DECIMAL(9, 6)) AS cost_impact_pct
FROM lines
