WITH month_ends AS (
    SELECT last_day(range) AS snapshot_date
    FROM range(DATE '2020-07-01', DATE '2022-04-01', INTERVAL 1 MONTH)
)
SELECT snapshot_date, user_id, count(*) AS no_of_transactions,
    sum(amount) FILTER (transaction_type = 'credit') AS amount_of_credits,
    sum(amount) FILTER (transaction_type = 'debit') AS amount_of_debits,
    count(DISTINCT month(row_time)) AS months_transacting,
    (snapshot_date - max(row_time)::DATE)::INT AS days_since_last_entry
FROM month_ends JOIN entries ON row_time::DATE <= snapshot_date
WHERE user_id IS NOT NULL GROUP BY snapshot_date, user_id
