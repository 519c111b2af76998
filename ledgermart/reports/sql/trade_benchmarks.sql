WITH shops AS (
    SELECT user_id, quantile_disc(gmv, 0.5)::DECIMAL(28, 2) AS median_monthly_gmv
    FROM (SELECT user_id, typed_month, sum(money) AS gmv FROM live_entries
          WHERE COLUMNS(['user_id', 'typed_month', 'money']) IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
), typed AS (
    SELECT user_id, coalesce(nullif(business_type, ''), 'unknown') AS business_type,
        median_monthly_gmv
    FROM shops LEFT JOIN last_profile_changes
        ON document_id = user_id AND operation IS DISTINCT FROM 'DELETE'
)
SELECT *, count(*) OVER trade AS peers,
    quantile_disc(median_monthly_gmv, 0.5) OVER trade AS peer_median,
    (rank() OVER (trade ORDER BY median_monthly_gmv) - 1) / peers AS share_below
FROM typed WINDOW trade AS (PARTITION BY business_type)
