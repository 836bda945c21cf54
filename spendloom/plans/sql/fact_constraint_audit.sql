WITH transactions AS $build_po_transactions, newest AS $build_reservations,
checked(constraint_name, fails) AS (
    SELECT unnest(['transaction_unique', 'exposure_unique', 'reservation_id_unique', 'reservation_line_unique',
                   'stored_reservation_line_unique', 'transaction_line', 'exposure_line']), NULL
    UNION ALL SELECT 'transaction_unique', count(*) OVER (PARTITION BY transaction_id) > 1 FROM transactions
    UNION ALL SELECT 'exposure_unique', count(*) OVER (PARTITION BY po_line_item_id, snapshot_date) > 1 FROM $load_grir_exposures
    UNION ALL SELECT 'reservation_id_unique', count(*) OVER (PARTITION BY reservation_line_id) > 1 FROM newest
    UNION ALL SELECT name, count(*) OVER (PARTITION BY name, reservation_number, reservation_line_number) > 1
              FROM (SELECT 'reservation_line_unique' AS name, * FROM newest
                    UNION ALL BY NAME SELECT 'stored_reservation_line_unique' AS name, * FROM $load_reservations)
              WHERE reservation_number IS NOT NULL AND reservation_line_number IS NOT NULL
    UNION ALL SELECT 'transaction_line', po_line_id NOT IN (SELECT po_line_id FROM stored_lines) FROM transactions
    UNION ALL SELECT 'exposure_line', po_line_id NOT IN (SELECT po_line_id FROM stored_lines) FROM $build_grir_exposures
)
SELECT constraint_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failing_rows FROM checked GROUP BY ALL
