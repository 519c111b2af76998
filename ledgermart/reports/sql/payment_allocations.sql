WITH laid_out AS (
    SELECT user_id, customer_id, transaction_type, document_id, money,
        make_timestamp(transaction_timestamp * 1000000::BIGINT)::DATE AS day,
        sum(money) OVER (PARTITION BY user_id, customer_id, transaction_type
                         ORDER BY transaction_timestamp, event_id) AS upto
    FROM live_entries
    WHERE user_id IS NOT NULL AND customer_id IS NOT NULL AND money > 0
        AND transaction_type IN ('credit', 'debit') AND day < DATE '2022-04-18'
), paid AS (
    SELECT user_id, customer_id, credit.document_id AS credit_id, debit.document_id AS debit_id,
        least(credit.upto, debit.upto)
            - greatest(credit.upto - credit.money, debit.upto - debit.money) AS passed,
        (debit.day - credit.day)::INT AS days_to_pay
    FROM laid_out AS credit JOIN laid_out AS debit USING (user_id, customer_id)
    WHERE credit.transaction_type = 'credit' AND debit.transaction_type = 'debit' AND passed > 0
), settled AS (
    SELECT document_id, sum(passed) AS passed
    FROM (SELECT unnest([credit_id, debit_id]) AS document_id, passed FROM paid) GROUP BY ALL
)
SELECT user_id, customer_id, credit_id, debit_id, passed::DECIMAL(18, 2) AS amount, days_to_pay
FROM paid
UNION ALL
SELECT user_id, customer_id, if(transaction_type = 'credit', document_id, NULL),
    if(transaction_type = 'debit', document_id, NULL),
    (money - coalesce(passed, 0))::DECIMAL(18, 2) AS rest, NULL
FROM laid_out LEFT JOIN settled USING (document_id) WHERE rest > 0
