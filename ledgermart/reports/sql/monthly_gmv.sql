WITH months AS (
    SELECT typed_month AS month, count(*) AS entries, count(DISTINCT user_id) AS users,
        sum(amount) AS gmv, sum(amount) FILTER (transaction_type = 'credit') AS credit_amount,
        sum(amount) FILTER (transaction_type = 'debit') AS debit_amount
    FROM live_entries GROUP BY ALL
), per_user AS (
    SELECT typed_month, sum(amount) AS user_gmv FROM live_entries
    WHERE user_id IS NOT NULL GROUP BY typed_month, user_id
)
SELECT months.*,
    (SELECT quantile_disc(user_gmv, 0.5) FROM per_user
     WHERE typed_month IS NOT DISTINCT FROM months.month) AS median_user_gmv,
    months.gmv / nullif(earlier.gmv, 0) AS growth
FROM months LEFT JOIN months AS earlier ON earlier.month + INTERVAL 1 MONTH = months.month
