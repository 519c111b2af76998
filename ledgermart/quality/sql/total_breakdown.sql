WITH changes AS (
    SELECT *, CASE WHEN document_id IS NULL THEN 'unidentified'
                   WHEN 'DELETE' IN (operation, lead(operation) OVER log) THEN 'deleted'
                   WHEN event_id IN (SELECT event_id FROM live_entries) THEN 'live'
                   ELSE 'edited' END AS fate
    FROM (SELECT DISTINCT * FROM ledger_rows WHERE document IS NOT NULL OR operation = 'DELETE')
    WINDOW log AS (PARTITION BY document_id ORDER BY row_time NULLS FIRST, event_id)
), parts AS (
    SELECT entries.user_id, entries.amount,
        if(row_number() OVER (PARTITION BY event_id) > 1, 'repeated', fate) AS part
    FROM entries JOIN changes USING (event_id)
)
SELECT user_id, sum(amount) AS total, sum(if(part = 'repeated', amount, 0)) AS repeated,
    sum(if(part = 'live', amount, 0)) AS live, sum(if(part = 'edited', amount, 0)) AS edited,
    sum(if(part = 'deleted', amount, 0)) AS deleted,
    sum(if(part = 'unidentified', amount, 0)) AS unidentified
FROM parts WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id
