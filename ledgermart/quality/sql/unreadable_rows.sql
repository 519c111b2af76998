SELECT source, event_id, document_id,
    CASE WHEN operation = 'DELETE' THEN 'deleted'
        WHEN regexp_full_match(coalesce(data, ''), '[ \t\r\n]*') THEN 'missing'
        WHEN json_valid(data) THEN 'not_object'
        ELSE 'malformed' END AS reason,
    data
FROM (SELECT 'raw_users' AS source, * FROM profile_rows
      UNION ALL BY NAME SELECT 'raw_transactions' AS source, * FROM ledger_rows)
WHERE document IS NULL
