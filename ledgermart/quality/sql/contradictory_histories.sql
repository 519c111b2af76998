WITH compared AS (
    SELECT *, max(user_last_activity) OVER (
        PARTITION BY id ORDER BY row_time NULLS FIRST, event_id) AS so_far
    FROM distinct_snapshots WHERE id IS NOT NULL
)
SELECT id AS user_id, count(*) AS snapshots, count(DISTINCT user_signup_date) AS signup_dates,
    count(*) FILTER (user_last_activity < so_far) AS activity_rollbacks,
    count(*) FILTER (user_last_activity < user_signup_date) AS active_before_signup,
    count(*) FILTER (rating < 1 OR rating > 5) AS bad_ratings
FROM compared GROUP BY id
HAVING signup_dates > 1 OR greatest(activity_rollbacks, active_before_signup, bad_ratings) > 0
