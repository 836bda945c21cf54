SELECT * EXCLUDE (source_seq, file_modified_at, file_name, is_newest),
       min(file_modified_at) OVER (PARTITION BY reservation_line_id) AS created_at, file_modified_at AS updated_at
FROM $prepared_workbooks
WHERE reservation_number <> '' AND reservation_line_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reservation_line_id ORDER BY file_modified_at DESC, file_name DESC, source_seq) = 1
