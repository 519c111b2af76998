WITH contents AS (
    SELECT file_id, count(*) AS records, any_value(header) AS header, count(*) FILTER (
        shape != 'ok' OR (document IS NULL AND operation IS DISTINCT FROM 'DELETE')) AS bad
    FROM delivered_rows GROUP BY file_id
)
SELECT file_id, coalesce(contents.records, 0) AS records, coalesce(bad, 0) AS bad_records,
    CASE WHEN contents.records IS NULL THEN 'empty'
        WHEN row_number() OVER (PARTITION BY body ORDER BY landed_at, file_id) > 1 THEN 'duplicate'
        WHEN NOT list_has_all(header, ['timestamp', 'data']) THEN 'bad_header'
        WHEN bad > 0 THEN 'rejected'
        ELSE 'accepted' END AS verdict
FROM export_files LEFT JOIN contents USING (file_id)
