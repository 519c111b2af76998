WITH checked AS (
    SELECT event_id, user_id, list_filter([
        CASE WHEN coalesce(user_id, '') = '' THEN 'no_user' END,
        CASE WHEN user_id != '' AND NOT EXISTS (FROM snapshots WHERE id = user_id)
            THEN 'unknown_user' END,
        CASE WHEN amount IS NULL THEN 'no_amount' END,
        CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
        CASE WHEN coalesce(transaction_type, '') NOT IN ('credit', 'debit')
            THEN 'unknown_transaction_type' END,
        CASE WHEN row_time IS NULL THEN 'timeless' END,
        CASE WHEN creation_timestamp IS NULL THEN 'no_creation_time' END,
        CASE WHEN transaction_timestamp > epoch(TIMESTAMP '2022-04-18') THEN 'dated_in_future' END
    ], lambda rule: rule IS NOT NULL) AS violations
    FROM distinct_entries
)
SELECT * FROM checked WHERE violations != []
