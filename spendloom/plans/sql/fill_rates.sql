WITH details AS (FROM $build_wbs_details),
reserved AS (SELECT *, open_reservation_value AS v FROM $build_reservations),
counts(table_name, column_name, row_count, filled_rows, filled_open_value) AS (
    SELECT 'wbs_details', 'location', count(*), count(location), NULL FROM details
    UNION ALL SELECT 'wbs_details', 'sub_business_lines', count(*), count(sub_business_lines), NULL FROM details
    UNION ALL SELECT 'reservations', 'wbs_number', count(*), count(wbs_number), coalesce(sum(v) FILTER (wbs_number IS NOT NULL), 0) FROM reserved
    UNION ALL SELECT 'reservations', 'po_number', count(*), count(po_number), coalesce(sum(v) FILTER (po_number IS NOT NULL), 0) FROM reserved
    UNION ALL SELECT 'reservations', 'asset_code', count(*), count(asset_code), coalesce(sum(v) FILTER (asset_code IS NOT NULL), 0) FROM reserved
    UNION ALL SELECT 'reservations', 'open_reservation_value', count(*), count(v), coalesce(sum(v), 0) FROM reserved
)
SELECT table_name, column_name, row_count, filled_rows,
       CAST(round_even(1000 * filled_rows / nullif(row_count, 0), 0) / 10 AS DECIMAL(4, 1)) AS filled_pct, filled_open_value
FROM counts
