WITH first_run AS (
    SELECT user_id, if(user_id IS NULL, NULL, count(*)) AS entries, DATE '2022-01-01' AS loaded
    FROM entries WHERE row_time < TIMESTAMP '2022-01-01'
    GROUP BY user_id HAVING bool_or(transaction_type = 'credit')
)
SELECT latest.*, coalesce(loaded, DATE '2022-04-18') AS first_loaded,
    first_run.entries AS previous_no_of_transactions
FROM ${ledgermart.plans:customer_table} AS latest
LEFT JOIN first_run ON latest.user_id IS NOT DISTINCT FROM first_run.user_id
