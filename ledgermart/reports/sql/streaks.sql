WITH days AS (
    SELECT *, typed_day - row_number() OVER (PARTITION BY user_id ORDER BY typed_day)::INT AS streak
    FROM (SELECT DISTINCT user_id, typed_day FROM live_entries
          WHERE user_id IS NOT NULL AND typed_day <= DATE '2022-04-17')
), runs AS (
    SELECT user_id, count(*)::INT AS length, min(typed_day) AS first_day, max(typed_day) AS last_day,
        first_day - lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day) - 1 AS gap
    FROM days GROUP BY user_id, streak
)
SELECT user_id, sum(length)::INT AS active_days, count(*)::INT AS streaks,
    max(length) AS longest_streak, first(first_day ORDER BY length DESC, first_day) AS longest_start,
    coalesce(max(length) FILTER (last_day = DATE '2022-04-17'), 0) AS current_streak,
    coalesce(max(gap), 0)::INT AS longest_gap
FROM runs GROUP BY user_id
