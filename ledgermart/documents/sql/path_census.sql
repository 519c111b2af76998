SELECT source,
    array_to_string(['/' || replace(replace(key, '~', '~0'), '/', '~1') FOR key IN path], '')
        AS path,
    CASE WHEN json_kind = 'VARCHAR' THEN 'string'
        WHEN json_kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_kind)
        ELSE 'number' END AS kind,
    count(*) AS documents, min(row_time) AS first_seen, max(row_time) AS last_seen
FROM members GROUP BY 1, 2, 3
