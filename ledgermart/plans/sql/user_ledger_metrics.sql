WITH months AS (
    SELECT user_id, month(row_time) AS month, sum(amount) AS gmv, count(amount) AS amounts
    FROM entries GROUP BY ALL
), medians AS (
    SELECT user_id, quantile_disc(gmv, 0.5) AS median_gmv_per_month,
        quantile_disc(amounts, 0.5) AS median_trans_per_month, count(month) AS months_transacting
    FROM months GROUP BY ALL
), totals AS (
    SELECT user_id,
        sum(amount) FILTER (transaction_type = 'credit') AS amount_of_credits,
        nullif(count(*) FILTER (transaction_type = 'credit'), 0) AS no_of_credits,
        sum(amount) FILTER (transaction_type = 'debit') AS amount_of_debits,
        nullif(count(*) FILTER (transaction_type = 'debit'), 0) AS no_of_debits,
        sum(amount) AS amount_of_total_transactions, count(*) AS no_of_transactions
    FROM entries GROUP BY ALL
)
SELECT totals.*, medians.* EXCLUDE user_id
FROM totals JOIN medians ON totals.user_id IS NOT DISTINCT FROM medians.user_id
