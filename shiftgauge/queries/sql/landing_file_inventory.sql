WITH expected AS (
    SELECT
        unnest((SELECT list(folder) FROM folders)) || '/' || full_date || '.csv' AS file_path,
        full_date AS file_date
    FROM dim_date
),
arrived AS (
    SELECT file_path, count(*) AS landed, max(landed_at) AS last_landed_at
    FROM landing_rows
    GROUP BY ALL
)
SELECT
    file_path,
    CASE
        WHEN file_date IS NULL THEN 'unexpected'
        WHEN landed IS NULL THEN 'missing'
        ELSE 'present'
    END AS file_status,
    file_date,
    coalesce(landed, 0) AS row_count,
    last_landed_at,
    if(file_date IS NULL, NULL, count(landed) OVER (PARTITION BY file_date) = 0) AS day_is_empty
FROM expected
FULL JOIN arrived USING (file_path)
