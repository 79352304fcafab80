-- with loaded_rows: FROM checked_rows WHERE file_date = DATE '2024-03-15'
-- with facts: FROM upserted_facts
FROM team_days WHERE date_id = 20240315
