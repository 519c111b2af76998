SELECT event_id,
    if(length("timestamp") > 10, "timestamp"[:7] || '...', "timestamp") AS "timestamp",
    if(length(user_id) > 10, user_id[:7] || '...', user_id) AS user_id,
    if(length(transaction_type) > 10, transaction_type[:7] || '...', transaction_type)
        AS transaction_type,
    amount, if(length(note) > 10, note[:7] || '...', note) AS note
FROM distinct_entries ORDER BY event_id LIMIT 5
