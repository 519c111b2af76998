WITH everyone AS (
    SELECT user_id FROM live_entries UNION SELECT id FROM snapshots
    UNION SELECT user_id FROM app_events
), totals AS (
    SELECT user_id,
        coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0) AS amount_of_credits,
        count(*) FILTER (transaction_type = 'credit') AS no_of_credits,
        coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0) AS amount_of_debits,
        count(*) FILTER (transaction_type = 'debit') AS no_of_debits,
        coalesce(sum(amount), 0) AS amount_of_total_transactions,
        count(event_id) AS no_of_transactions
    FROM everyone LEFT JOIN live_entries USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id
), medians AS (
    SELECT user_id, quantile_disc(gmv, 0.5) AS median_gmv_per_month,
        quantile_disc(amounts, 0.5) AS median_trans_per_month, count(*) AS months
    FROM (SELECT user_id, sum(amount) AS gmv, count(amount) AS amounts FROM live_entries
          WHERE row_time IS NOT NULL GROUP BY user_id, date_trunc('month', row_time))
    GROUP BY user_id
), profiles AS (
    SELECT id AS user_id, avg(rating) AS rating,
        make_timestamp(max(user_last_activity) * 1000000::BIGINT) AS user_last_activity,
        make_timestamp(min(user_signup_date) * 1000000::BIGINT) AS signup
    FROM distinct_snapshots GROUP BY id
)
SELECT totals.*, rating, user_last_activity,
    (DATE '2022-04-18' - user_last_activity::DATE)::INT AS days_since_last_activity,
    TIMESTAMP '2022-04-18' AS created_at,
    (DATE '2022-04-18' - signup::DATE)::INT AS days_since_signup,
    first_devices.* EXCLUDE user_id, median_gmv_per_month, median_trans_per_month,
    coalesce(months, 0) AS months_transacting
FROM totals LEFT JOIN medians USING (user_id) LEFT JOIN profiles USING (user_id)
LEFT JOIN first_devices USING (user_id)
