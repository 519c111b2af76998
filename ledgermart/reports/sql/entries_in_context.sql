WITH instants AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY user_id, row_time ORDER BY row_id DESC) = 1
)
SELECT event_id, entry.user_id, amount, row_id AS matched_row_id, app_version, city_geoip AS city,
    device_model AS phone_model
FROM distinct_entries AS entry
ASOF LEFT JOIN instants ON entry.user_id = instants.user_id AND entry.row_time >= instants.row_time
