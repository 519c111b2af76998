SELECT document_id, previous_document_id, user_id, money AS amount, gap::INT AS gap_seconds
FROM (
    SELECT *, lag(document_id) OVER alike AS previous_document_id,
        creation_timestamp::BIGINT - lag(creation_timestamp) OVER alike AS gap
    FROM live_entries WHERE COLUMNS(['user_id', 'creation_timestamp', 'money']) IS NOT NULL
    WINDOW alike AS (PARTITION BY user_id, customer_id, transaction_type, money
                     ORDER BY creation_timestamp, event_id)
) WHERE gap <= 60
