-- The rows of all workbooks with their keys split, marking the newest workbook and internal transfers.
SELECT * REPLACE (regexp_replace(pegged_po_line, '-0*(\d+)\z', '-\1') AS pegged_po_line,
                  regexp_replace(pegged_po, '\.0\z', '') AS pegged_po),
       rank() OVER (ORDER BY file_modified_at DESC, file_name DESC) = 1 AS is_newest,
       upper(regexp_replace(profit_center_line, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS profit_line,
       upper(regexp_replace(cost_center_line, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS cost_line,
       coalesce(profit_line IN ('WCM', 'WCF', 'WCD') AND coalesce(cost_line, profit_line) = profit_line, false) AS is_internal,
       regexp_replace(regexp_replace(reservation_line_id, '-[^-]*\z', ''), '\.0\z', '') AS reservation_number,
       try_cast(regexp_extract(reservation_line_id, '-(\d+)\z', 1) AS INT) AS reservation_line_number
FROM reservations
