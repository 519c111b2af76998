SELECT fact.document_id, fact.user_id, coalesce(version, 0) AS version, business_name, business_type,
    typed_day AS day, typed_month AS month, transaction_type, type, customer_id, money AS amount
FROM live_entries AS fact
LEFT JOIN ${ledgermart.maintenance:profile_periods} AS shop ON shop.document_id = fact.user_id
    AND make_timestamp(creation_timestamp * 1000000::BIGINT) >= valid_from
    AND make_timestamp(creation_timestamp * 1000000::BIGINT) < coalesce(valid_to, 'infinity')
