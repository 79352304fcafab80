-- with loaded_rows: FROM checked_rows WHERE file_date BETWEEN '2024-01-01' AND '2024-03-30'
-- with facts: FROM winning_rows
FROM team_days
