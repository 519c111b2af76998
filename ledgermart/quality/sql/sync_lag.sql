SELECT row_time::DATE AS day, count(*) AS entries, count(*) FILTER (lag < 0) AS ahead,
    count(*) FILTER (lag > 3600) AS late_hour, count(*) FILTER (lag > 86400) AS late_day,
    count(*) FILTER (date_trunc('month', row_time) != typed_month) AS other_month,
    quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM (SELECT *, floor(epoch(row_time))::BIGINT - creation_timestamp AS lag FROM distinct_entries)
WHERE operation = 'CREATE' AND lag IS NOT NULL GROUP BY ALL
