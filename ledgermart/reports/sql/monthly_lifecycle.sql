WITH states AS (
    SELECT range::DATE AS month, user_id, bool_or(typed_month = range) AS active,
        bool_or(typed_month = range - INTERVAL 1 MONTH) AS was_active,
        bool_or(typed_month < range) AS known
    FROM range(DATE '2020-07-01', DATE '2022-05-01', INTERVAL 1 MONTH)
    LEFT JOIN live_entries ON typed_month <= range AND user_id IS NOT NULL
    GROUP BY range, user_id
)
SELECT month, count(*) FILTER (active) AS active_users,
    count(*) FILTER (active AND NOT known) AS new_users,
    count(*) FILTER (active AND was_active) AS retained_users,
    count(*) FILTER (active AND known AND NOT was_active) AS returning_users,
    count(*) FILTER (was_active AND NOT active) AS lost_users
FROM states GROUP BY month
