WITH stored AS (
    SELECT 'raw_transactions' AS source, row_time::DATE AS stored_on FROM ledger_rows
    UNION ALL SELECT 'raw_users', row_time::DATE FROM profile_rows
    UNION ALL SELECT 'raw_analytics', row_time::DATE FROM app_events
), days AS (
    SELECT unnest(['raw_transactions', 'raw_users', 'raw_analytics']) AS source, range::DATE AS day
    FROM range(DATE '2020-07-01', DATE '2022-04-18', INTERVAL 1 DAY)
)
SELECT days.source, day, count(*) FILTER (stored_on = day) AS row_count,
    count(*) FILTER (stored_on < day) AS previous_week,
    CASE WHEN previous_week = 0 THEN 'no_baseline'
        WHEN row_count < previous_week / 14 THEN 'low'
        WHEN row_count > previous_week * 2 / 7 THEN 'high'
        ELSE 'ok' END AS status
FROM days LEFT JOIN stored ON days.source = stored.source AND stored_on BETWEEN day - 7 AND day
GROUP BY days.source, day
