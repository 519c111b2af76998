SELECT closed.document_id AS user_id, closed.row_time AS closed_at,
    (SELECT count(*) FROM raw_users WHERE document_id = closed.document_id) AS user_rows,
    (SELECT count(*) FROM ledger_rows AS ledger
     WHERE ledger.user_id = closed.document_id OR (ledger.user_id IS NULL
        AND parent_path = 'users/' || closed.document_id || '/entries')) AS transaction_rows,
    (SELECT count(*) FROM app_events AS app WHERE app.user_id = closed.document_id)
        AS analytics_rows
FROM last_profile_changes AS closed WHERE operation = 'DELETE'
