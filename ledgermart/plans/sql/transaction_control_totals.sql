SELECT date_trunc('month', row_time)::DATE AS month, transaction_type, count(*) AS entries,
    count(DISTINCT user_id) AS users, count(amount) AS amounts, sum(amount) AS amount,
    coalesce(sum(length(note)), 0)::BIGINT AS note_chars
FROM entries GROUP BY ALL
