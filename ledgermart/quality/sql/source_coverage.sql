WITH sightings AS (
    SELECT user_id, 'entry' AS source, transaction_type, amount FROM entries
    UNION ALL SELECT id, 'snapshot', NULL, NULL FROM snapshots WHERE id IS NOT NULL
    UNION ALL SELECT user_id, 'app', NULL, NULL FROM app_events WHERE user_id IS NOT NULL
), per_user AS (
    SELECT user_id,
        CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN bool_or(transaction_type = 'credit') THEN 'credit'
            WHEN bool_or(source = 'entry') THEN 'no_credit'
            ELSE 'none' END AS ledger,
        bool_or(source = 'snapshot') AS has_profile, bool_or(source = 'app') AS has_analytics,
        count(*) FILTER (source = 'entry') AS entries, sum(amount) AS amount
    FROM sightings GROUP BY user_id
)
SELECT ledger, has_profile, has_analytics, count(user_id) AS users,
    sum(entries)::BIGINT AS entries, sum(amount) AS amount
FROM per_user GROUP BY ALL
