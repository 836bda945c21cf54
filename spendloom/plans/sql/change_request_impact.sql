WITH requests AS (
    SELECT po_line_id, request.operation_type AS kind, request.requested_at, TRY_CAST(request.new_value AS JSON) AS asked
    FROM (SELECT po_line_id, unnest(change_requests) AS request FROM stored_lines)
    WHERE request.request_status IN ('pending', 'approved')
),
valued AS (
    SELECT *,
           CASE WHEN kind = 'change_quantity' AND json_type(asked, 'quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND TRY_CAST(asked ->> 'quantity' AS DOUBLE) >= 0
                THEN TRY_CAST(asked ->> 'quantity' AS DECIMAL(18, 4)) END AS quantity,
           CASE WHEN kind = 'change_date' AND regexp_full_match(asked ->> 'delivery_date', '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(asked ->> 'delivery_date' AS DATE) END AS day
    FROM requests
),
per_line AS (
    SELECT po_line_id, count(*) AS request_count, bool_or(kind = 'cancel') AS to_cancel,
           first(quantity ORDER BY requested_at DESC NULLS LAST, quantity DESC) FILTER (quantity IS NOT NULL) AS new_qty,
           first(day ORDER BY requested_at DESC NULLS LAST, day DESC) FILTER (day IS NOT NULL) AS new_date
    FROM valued WHERE kind = 'cancel' OR quantity IS NOT NULL OR day IS NOT NULL
    GROUP BY ALL
),
unpriced AS (SELECT *, new_qty - ordered_qty AS qty FROM per_line JOIN $kept_lines USING (po_line_id))
SELECT po_line_id, request_count, to_cancel, coalesce(new_qty, l.ordered_qty) AS planned_qty,
       coalesce(new_date, l.expected_delivery_date) AS planned_delivery_date, open_po_value,
       CAST(if(to_cancel OR is_closed, 0, open_po_value + if(new_qty IS NULL, 0, priced)) AS DECIMAL(38, 2)) AS planned_open_value
FROM $amounts_at_line_price JOIN $clean_po_lines l USING (po_line_id) JOIN $line_open_balances USING (po_line_id)
