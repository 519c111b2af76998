SELECT user_id, day, count(*) FILTER (day - typed_day < 7) AS entries_7d,
    count(*) FILTER (day - typed_day < 30) AS entries_30d,
    coalesce(sum(money) FILTER (day - typed_day < 30 AND transaction_type = 'credit'), 0)
        ::DECIMAL(28, 2) AS credits_30d,
    coalesce(sum(money) FILTER (day - typed_day < 30 AND transaction_type = 'debit'), 0)
        ::DECIMAL(28, 2) AS debits_30d,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS gmv_90d,
    count(DISTINCT customer_id) FILTER (day - typed_day < 30) AS customers_30d
FROM (SELECT DISTINCT user_id, typed_day AS day FROM live_entries) JOIN live_entries USING (user_id)
WHERE day - typed_day BETWEEN 0 AND 89 GROUP BY user_id, day
