SELECT date_trunc('month', make_timestamp(transaction_timestamp * 1000000::BIGINT))::DATE AS month,
    count(*) FILTER (row_time IS NULL OR row_time < TIMESTAMP '2022-04-01') AS rows_before,
    count(*) AS rows_after, sum(amount) AS amount,
    count(*) FILTER (row_time >= TIMESTAMP '2022-04-01') > 0 AS rewritten
FROM distinct_entries GROUP BY ALL
