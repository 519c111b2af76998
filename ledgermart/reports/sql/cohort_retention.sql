WITH cohorts AS (
    SELECT id AS user_id,
        date_trunc('month', make_timestamp(min(user_signup_date) * 1000000::BIGINT))::DATE AS cohort
    FROM snapshots WHERE id IS NOT NULL GROUP BY id
), user_months AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, DATE '2022-04-01')))::INT
        AS months_since
    FROM cohorts WHERE cohort BETWEEN DATE '2020-07-01' AND DATE '2022-04-01'
)
SELECT cohort, months_since, count(*) AS cohort_size, count(typed_month) AS active_users,
    active_users / cohort_size AS retention
FROM user_months LEFT JOIN (SELECT DISTINCT user_id AS typist, typed_month FROM live_entries)
    ON typist = user_id AND typed_month = cohort + to_months(months_since)
GROUP BY cohort, months_since
