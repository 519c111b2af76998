SELECT grouping(city, language, phone_model)::INT AS level, city, language, phone_model,
    count(*) AS customers, sum(no_of_transactions)::BIGINT AS entries,
    sum(amount_of_total_transactions) AS gmv, avg(rating) AS rating
FROM ${ledgermart.plans:customer_table} WHERE user_id IS NOT NULL
GROUP BY CUBE (city, language, phone_model) HAVING customers > 0
