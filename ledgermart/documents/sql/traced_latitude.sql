WITH reached AS (
    SELECT event_id, len(path) AS depth, json_kind, as_float FROM profile_members
    WHERE path = ['business_card', 'coordinates', 'lat'][:len(path)]
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY depth DESC) = 1
)
SELECT event_id,
    CASE WHEN depth = 3 THEN 'found' WHEN json_kind != 'OBJECT' THEN 'not_object'
        ELSE 'missing_key' END AS status,
    ['business_card', 'coordinates', 'lat'][coalesce(depth, 0) + 1] AS failed_key,
    if(depth = 3, as_float, NULL) AS lat
FROM distinct_snapshots LEFT JOIN reached USING (event_id)
