WITH requests AS (
    SELECT po_line_id, request.*, place
    FROM (SELECT po_line_id, unnest(change_requests) AS request, generate_subscripts(change_requests, 1) AS place FROM stored_lines)
    WHERE request.operation_type = 'cancel'
),
per_line AS (
    SELECT po_line_id, count(*) AS requests, max(requested_at) AS last_requested_at, bool_or(request_status = 'pending') AS pending,
           last(request_status ORDER BY requested_at NULLS FIRST, place)
               FILTER (request_status IN ('approved', 'completed', 'rejected')) AS decided
    FROM requests GROUP BY po_line_id
)
SELECT po_line_id, po_lifecycle_status,
       CASE WHEN decided IS NULL THEN po_lifecycle_status
            WHEN decided = 'rejected' THEN 'cancellation_rejected'
            ELSE 'cancelled' END AS effective_status,
       coalesce(pending, false) AS cancellation_pending, coalesce(requests, 0) AS cancel_requests, last_requested_at, open_po_value
FROM $line_status_flags JOIN $line_open_balances USING (po_line_id) LEFT JOIN per_line USING (po_line_id)
