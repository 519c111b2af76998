SELECT city, month,
    row_number() OVER (PARTITION BY city, month ORDER BY credit_amount DESC, user_id)::INT
        AS position,
    user_id, credit_amount, credits
FROM (
    SELECT user_id, typed_month AS month, sum(money)::DECIMAL(28, 2) AS credit_amount,
        count(*) AS credits
    FROM live_entries
    WHERE transaction_type = 'credit' AND COLUMNS(['user_id', 'typed_month', 'money']) IS NOT NULL
    GROUP BY ALL
) LEFT JOIN first_devices USING (user_id)
QUALIFY position <= 10
