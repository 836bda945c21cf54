-- The load-ready rows of every reservations workbook.
SELECT source_seq, reservation_line_id, reservation_number, reservation_line_number,
       try_cast(regexp_extract(creation_date, '^\d{4}-\d\d-\d\d') AS DATE) AS reservation_creation_date,
       try_cast(regexp_extract(requirement_date, '^\d{4}-\d\d-\d\d') AS DATE) AS reservation_requirement_date,
       part_number, description, open_qty AS open_reservation_qty, open_value AS open_reservation_value,
       reservation_status, reservation_source, wbs_number, requester_alias,
       if(regexp_full_match(plant, '\d+(\.\d+)?'), coalesce(nullif(ltrim(split_part(plant, '.', 1), '0'), ''), '0'), plant) AS plant_code,
       regexp_replace(regexp_replace(pegged_po_line, '-[^-]*\z', ''), '\.0\z', '') AS po_number,
       try_cast(regexp_extract(pegged_po_line, '-(\d+)\z', 1) AS INT) AS po_line_number,
       pegged_po_line AS po_line_id,
       if(bar > 0, regexp_replace(asset_num[:bar - 1], '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'), asset_num) AS asset_code,
       if(bar > 0, regexp_replace(asset_num[bar + 1:], '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'), NULL) AS asset_serial_number,
       file_modified_at, file_name, is_newest
FROM (SELECT *, strpos(asset_num, '|') AS bar FROM $normalised_reservations)
WHERE NOT is_internal AND reservation_line_id IS NOT NULL
