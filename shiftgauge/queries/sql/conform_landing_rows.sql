SELECT * EXCLUDE (file_path, landed_at) FROM checked_rows
