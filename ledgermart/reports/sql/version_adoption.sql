WITH highest AS (
    SELECT date_trunc('week', row_time)::DATE AS week, user_id,
        max(string_split(app_version, '.')::INT[]) AS version
    FROM user_events WHERE regexp_full_match(app_version, '\d{1,9}\.\d{1,9}\.\d{1,9}') GROUP BY ALL
)
SELECT week, version[1] AS major, version[2] AS minor, version[3] AS patch, count(*) AS users,
    users / sum(users) OVER (PARTITION BY week) AS share,
    sum(users) OVER (PARTITION BY week ORDER BY version DESC) / sum(users) OVER (PARTITION BY week)
        AS share_at_least
FROM highest GROUP BY week, version
