WITH accounts AS (
    SELECT document_id AS user_id, 'raw_users' AS source, 'profile' AS prefix, event_id
    FROM last_profile_changes WHERE operation IS DISTINCT FROM 'DELETE'
), chosen AS (
    FROM accounts
    UNION ALL
    SELECT user_id, 'raw_transactions', 'last_entry', event_id
    FROM live_entries SEMI JOIN accounts USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY row_time DESC NULLS LAST, event_id DESC) = 1
)
SELECT user_id, prefix || '_' || array_to_string(path, '_') AS name, text AS value
FROM chosen JOIN members USING (source, event_id) WHERE json_kind != 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY user_id, name ORDER BY place DESC) = 1
