WITH demand AS (
    SELECT *, sum(coalesce(open_reservation_qty, 0)) OVER (
        PARTITION BY po_line_id ORDER BY reservation_requirement_date NULLS LAST, source_seq) AS demand_so_far
    FROM $build_reservations WHERE po_line_id IS NOT NULL
)
SELECT source_seq, reservation_line_id, d.po_line_id, demand_so_far, open_po_qty, expected_delivery_date,
       CASE WHEN l.po_line_id IS NULL THEN 'no_line'
            WHEN demand_so_far > coalesce(open_po_qty, 0) THEN 'short'
            WHEN expected_delivery_date IS NULL OR reservation_requirement_date IS NULL THEN 'undated'
            WHEN expected_delivery_date > reservation_requirement_date THEN 'late'
            ELSE 'covered' END AS supply_status
FROM demand d
LEFT JOIN $kept_lines l ON l.po_line_id = d.po_line_id
LEFT JOIN $line_open_balances b ON b.po_line_id = d.po_line_id
