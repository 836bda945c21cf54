SELECT * EXCLUDE (file_modified_at, file_name, is_newest) FROM $prepared_workbooks WHERE is_newest
