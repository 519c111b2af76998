WITH started AS (
    SELECT user_id AS who, min(row_time) AS signup, signup + INTERVAL 14 DAY AS deadline
    FROM user_events WHERE event_name = 'sign_up' GROUP BY user_id
), with_customer AS (
    SELECT *, (SELECT min(row_time) FROM user_events WHERE user_id = who
        AND event_name = 'add_customer' AND row_time BETWEEN signup AND deadline) AS customer
    FROM started
), with_entry AS (
    SELECT *, (SELECT min(row_time) FROM user_events WHERE user_id = who
        AND event_name = 'add_entry' AND row_time BETWEEN customer AND deadline) AS entry
    FROM with_customer
), with_reminder AS (
    SELECT *, (SELECT min(row_time) FROM user_events WHERE user_id = who
        AND event_name = 'send_reminder' AND row_time BETWEEN entry AND deadline) AS reminder
    FROM with_entry
)
SELECT date_trunc('month', signup)::DATE AS month, count(*) AS signed_up,
    count(customer) AS added_customer, count(entry) AS added_entry, count(reminder) AS sent_reminder,
    quantile_disc((epoch_us(entry) - epoch_us(signup)) // 1000000, 0.5) AS median_seconds_to_entry
FROM with_reminder GROUP BY ALL
