SELECT
    row_id,
    file_path,
    date_id,
    (file_date - full_date)::INT AS days_late,
    folders.folder AS expected_folder,
    coalesce(folders.folder <> located_rows.folder, false) AS wrong_folder
FROM located_rows
JOIN dim_date USING (date_id)
JOIN dim_channels USING (channel_id)
LEFT JOIN folders USING (channel_name)
WHERE file_date IS NOT NULL AND (days_late <> 0 OR wrong_folder)
