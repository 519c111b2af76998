SELECT event_id, if(row_time >= TIMESTAMP '2022-03-01', 2, 1) AS loaded_in, money AS amount,
    if(loaded_in = 1, distinct_entries.amount, NULL) AS previous_amount, creation_timestamp,
    customer_net_balance_after_transaction, note, transaction_timestamp, transaction_type,
    type AS entry_type, user_id, customer_id, reminder_due
FROM distinct_entries
