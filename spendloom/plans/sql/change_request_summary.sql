WITH requests AS (
    SELECT coalesce(request.operation_type, '<NULL>') AS operation_type, coalesce(request.request_status, '<NULL>') AS request_status,
           request.requested_at, po_value_usd,
           row_number() OVER (PARTITION BY po_line_item_id, operation_type, request_status) = 1 AS is_first
    FROM (SELECT po_line_item_id, po_value_usd, unnest(change_requests) AS request FROM stored_lines WHERE is_active)
    WHERE request IS NOT NULL
)
SELECT operation_type, request_status, count(*) AS request_count, count(*) FILTER (is_first) AS line_count,
       sum(po_value_usd) FILTER (is_first) AS line_value, min(requested_at) AS oldest_requested_at
FROM requests
GROUP BY ALL
