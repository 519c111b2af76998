WITH broken AS (
    SELECT 'raw_users' AS source, event_id, data FROM profile_rows WHERE document IS NULL
    UNION SELECT 'raw_transactions', event_id, data FROM ledger_rows WHERE document IS NULL
), attempts AS (
    SELECT *, 'text_after_object' AS repair, regexp_replace(data, '[^}]*$', '') AS repaired
    FROM broken
    UNION ALL SELECT *, 'single_quotes', replace(data, '''', '"') FROM broken
)
SELECT * FROM attempts WHERE CASE WHEN json_valid(repaired) THEN json_type(repaired) = 'OBJECT' END
