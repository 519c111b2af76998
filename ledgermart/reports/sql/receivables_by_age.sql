WITH movements AS (
    SELECT *, if(transaction_type = 'credit', money, 0) AS lent,
        DATE '2022-04-18' - make_timestamp(transaction_timestamp * 1000000::BIGINT)::DATE AS age
    FROM live_entries
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND money > 0
        AND transaction_type IN ('credit', 'debit') AND age > 0
), settled AS (
    SELECT *, least(lent, sum(lent) OVER (account ORDER BY transaction_timestamp, event_id)
        - sum(money - lent) OVER account) AS unpaid
    FROM movements WINDOW account AS (PARTITION BY user_id, customer_id)
)
SELECT user_id, customer_id, sum(unpaid)::DECIMAL(28, 2) AS outstanding,
    sum(if(age <= 30, unpaid, 0))::DECIMAL(28, 2) AS due_0_30,
    sum(if(age > 30 AND age <= 60, unpaid, 0))::DECIMAL(28, 2) AS due_31_60,
    sum(if(age > 60 AND age <= 90, unpaid, 0))::DECIMAL(28, 2) AS due_61_90,
    sum(if(age > 90, unpaid, 0))::DECIMAL(28, 2) AS due_over_90, max(age)::INT AS oldest_age
FROM settled WHERE unpaid > 0 GROUP BY ALL
