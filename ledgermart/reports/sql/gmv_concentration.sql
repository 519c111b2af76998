WITH ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(gmv) OVER ranking AS so_far,
        sum(gmv) OVER () AS total
    FROM (SELECT user_id, sum(money)::DECIMAL(28, 2) AS gmv FROM live_entries
          WHERE user_id IS NOT NULL AND money > 0 GROUP BY ALL)
    WINDOW ranking AS (ORDER BY gmv DESC, user_id)
)
SELECT user_id, gmv, position, so_far / total AS cumulative_share,
    CASE WHEN so_far - gmv < 0.8 * total THEN 'A' WHEN so_far - gmv < 0.95 * total THEN 'B'
        ELSE 'C' END AS tier
FROM ranked
