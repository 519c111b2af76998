SELECT user_id, arg_max(device_language, place) AS language,
    arg_max(nullif(city_geoip, '(not set)'), place) AS city,
    arg_max(app_version, place) AS app_version, arg_max(device_model, place) AS phone_model,
    max(row_time) AS last_seen, count(DISTINCT device_id) AS devices
FROM (SELECT *, row_number() OVER (ORDER BY row_time NULLS FIRST, row_id) AS place FROM app_events)
WHERE user_id IS NOT NULL GROUP BY user_id
