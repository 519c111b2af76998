SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT user_id, (DATE '2022-04-18' - max(typed_day))::INT AS recency_days, count(*) AS frequency,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS monetary
    FROM live_entries WHERE user_id IS NOT NULL AND typed_day < DATE '2022-04-18' GROUP BY user_id
)
