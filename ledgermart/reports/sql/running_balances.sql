SELECT document_id, user_id, customer_id,
    sum(coalesce(CASE transaction_type WHEN 'credit' THEN money WHEN 'debit' THEN -money END, 0))
        OVER (PARTITION BY user_id, customer_id ORDER BY creation_timestamp, event_id)
        ::DECIMAL(28, 2) AS running_balance,
    stated_balance, (stated_balance - running_balance)::DECIMAL(28, 2) AS drift
FROM live_entries WHERE COLUMNS(['user_id', 'customer_id', 'creation_timestamp']) IS NOT NULL
