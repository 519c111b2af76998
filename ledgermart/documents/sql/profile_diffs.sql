WITH pairs AS (
    SELECT event_id, document_id, lag(event_id) OVER (
        PARTITION BY document_id ORDER BY row_time NULLS FIRST, event_id) AS earlier_id
    FROM distinct_snapshots WHERE document_id IS NOT NULL QUALIFY earlier_id IS NOT NULL
), leaves AS (
    SELECT event_id AS owner, text,
        array_to_string(['/' || replace(replace(key, '~', '~0'), '/', '~1') FOR key IN path], '')
            AS path
    FROM profile_members WHERE json_kind != 'OBJECT'
)
SELECT event_id, path, document_id,
    CASE WHEN old.owner IS NULL THEN 'added' WHEN new.owner IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    old.text AS old_value, new.text AS new_value
FROM (FROM pairs JOIN leaves ON owner = earlier_id) AS old
FULL JOIN (FROM pairs JOIN leaves ON owner = event_id) AS new USING (event_id, path, document_id)
WHERE old.owner IS NULL OR new.owner IS NULL OR old.text IS DISTINCT FROM new.text
