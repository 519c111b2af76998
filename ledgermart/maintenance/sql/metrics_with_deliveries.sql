WITH everything AS (
    SELECT user_id, row_time, transaction_type, amount FROM entries
    UNION ALL
    SELECT user_id, row_time, transaction_type, amount FROM delivered_rows
    WHERE document IS NOT NULL AND file_id IN (SELECT min(file_id) FROM export_files GROUP BY body)
), medians AS (
    SELECT user_id, quantile_disc(gmv, 0.5) AS median_gmv_per_month,
        quantile_disc(amounts, 0.5) AS median_trans_per_month, count(month) AS months_transacting
    FROM (SELECT user_id, month(row_time) AS month, sum(amount) AS gmv, count(amount) AS amounts
          FROM everything GROUP BY ALL)
    GROUP BY user_id
), totals AS (
    SELECT user_id, sum(amount) FILTER (transaction_type = 'credit') AS amount_of_credits,
        sum(amount) FILTER (transaction_type = 'debit') AS amount_of_debits,
        count(*) FILTER (transaction_type = 'credit') AS no_of_credits,
        count(*) FILTER (transaction_type = 'debit') AS no_of_debits, count(*) AS no_of_transactions
    FROM everything GROUP BY user_id
)
SELECT * FROM totals JOIN medians USING (user_id)
