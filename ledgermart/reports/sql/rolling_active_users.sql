WITH active AS (
    SELECT user_id, row_time::DATE AS seen FROM entries
    UNION SELECT user_id, row_time::DATE FROM app_events
), days AS (
    SELECT range::DATE AS day FROM range(DATE '2020-07-01', DATE '2022-04-18', INTERVAL 1 DAY)
)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS dau,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS wau, count(DISTINCT user_id) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN active ON seen BETWEEN day - 29 AND day GROUP BY day
