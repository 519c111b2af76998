SELECT row_id, user_id,
    nullif(translate(regexp_split_to_array(trim(device_language, ' '), '[-_]')[1],
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS device_language,
    nullif(nullif(translate(trim(city_geoip, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(not set)') AS city_geoip,
    string_split(nullif(regexp_extract(trim(app_version, ' '),
        '^(\d{1,9}\.\d{1,9}\.\d{1,9})(\D|$)', 1), ''), '.')::INT[] AS app_version
FROM app_events
