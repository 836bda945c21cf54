WITH cells(column_name, cell) AS (
    SELECT 'po_lifecycle_status', po_lifecycle_status FROM $line_status_flags
    UNION ALL SELECT 'transaction_type', transaction_type FROM $build_po_transactions
    UNION ALL SELECT unnest(['wbs_source', 'location']), unnest([wbs_source, location]) FROM $build_wbs_details
    UNION ALL SELECT unnest(['reservation_status', 'reservation_source']), unnest([reservation_status, reservation_source])
              FROM $build_reservations
),
counts AS (SELECT column_name, coalesce(cell, '<NULL>') AS column_value, count(*) AS row_count FROM cells GROUP BY ALL)
SELECT * EXCLUDE (all_rows), CAST(round_even(1000 * row_count / all_rows, 0) / 10 AS DECIMAL(4, 1)) AS pct
FROM (SELECT *, sum(row_count) OVER (PARTITION BY column_name) AS all_rows FROM counts)
