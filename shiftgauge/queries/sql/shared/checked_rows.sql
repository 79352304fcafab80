SELECT
    row_id,
    file_path,
    landed_at,
    folder,
    file_date,
    checked.* EXCLUDE (feed, record_id, fault),
    fault IS NULL AS is_valid
FROM located_rows
JOIN checked_records AS checked ON feed = 'file' AND record_id = row_id
WHERE file_date IS NOT NULL
