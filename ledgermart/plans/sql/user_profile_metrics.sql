SELECT user_id, rating, user_last_activity,
    (DATE '2022-04-18' - user_last_activity::DATE)::INT AS days_since_last_activity,
    TIMESTAMP '2022-04-18' AS created_at,
    (DATE '2022-04-18' - signup::DATE)::INT AS days_since_signup
FROM (
    SELECT id AS user_id, avg(rating) AS rating,
        make_timestamp(max(user_last_activity) * 1000000::BIGINT) AS user_last_activity,
        make_timestamp(first(user_signup_date ORDER BY event_id) * 1000000::BIGINT) AS signup
    FROM snapshots WHERE id IS NOT NULL GROUP BY id
)
