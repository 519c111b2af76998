SELECT event_id, array_to_string(path, '_') AS name, text AS value
FROM profile_members WHERE json_kind != 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY event_id, name ORDER BY place DESC) = 1
