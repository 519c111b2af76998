WITH once AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY user_id, row_time, event_name ORDER BY row_id) = 1
), marked AS (
    SELECT *, coalesce(row_time > INTERVAL 30 MINUTE
        + lag(row_time) OVER (PARTITION BY user_id ORDER BY row_time, row_id), true) AS opens
    FROM once
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY row_time, row_id)
        AS session_no
    FROM marked
)
SELECT user_id, session_no, min(row_time) AS started_at, max(row_time) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_name = 'add_entry') AS entries_added,
    first(app_version ORDER BY row_time, row_id) AS app_version
FROM numbered GROUP BY user_id, session_no
