SELECT document_id, event_id, row_time AS changed_at, user_id, customer_id, transaction_type,
    amount, note, changes
FROM live_entries JOIN (
    SELECT document_id, count(DISTINCT event_id) AS changes FROM ledger_rows
    WHERE document IS NOT NULL OR operation = 'DELETE' GROUP BY ALL
) USING (document_id)
